SELECT model_name, test_view, sum(s.support)::BIGINT AS support, sum(correct) / sum(s.support) AS accuracy,
    avg(f1) AS macro_f1, sum(f1 * s.support) / sum(s.support) AS weighted_f1
FROM class_scores s
GROUP BY model_name, test_view
