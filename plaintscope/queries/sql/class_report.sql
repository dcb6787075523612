SELECT * FROM (
    SELECT model_name, test_view, label, precision, recall, f1, support FROM class_scores
    UNION ALL
    SELECT model_name, test_view, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM class_scores
    GROUP BY model_name, test_view
    UNION ALL
    SELECT model_name, test_view, 'weighted avg', sum(precision * support) / sum(support),
        sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM class_scores
    GROUP BY model_name, test_view
)
WHERE test_view <> 'balanced'
