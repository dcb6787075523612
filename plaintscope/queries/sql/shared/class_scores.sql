SELECT model_name, test_view, label,
    coalesce(sum(weight) FILTER (actual = label AND predicted = label), 0) AS correct,
    coalesce(sum(weight) FILTER (actual = label), 0)::BIGINT AS support,
    coalesce(correct / sum(weight) FILTER (predicted = label), 0) AS precision,
    coalesce(correct / nullif(support, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM (SELECT *, unnest((SELECT list(label) FROM class_labels)) AS label FROM answers)
GROUP BY model_name, test_view, label
