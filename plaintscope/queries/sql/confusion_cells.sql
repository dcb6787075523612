SELECT model_name, test_view, actual, predicted, coalesce(sum(a.weight), 0)::BIGINT AS weight,
    coalesce(sum(a.weight), 0) / sum(sum(a.weight)) OVER (PARTITION BY model_name, test_view, actual) AS row_share
FROM (SELECT model_name, test_view, label AS actual FROM class_scores)
JOIN (SELECT model_name, test_view, label AS predicted FROM class_scores) USING (model_name, test_view)
LEFT JOIN answers a USING (model_name, test_view, actual, predicted)
GROUP BY model_name, test_view, actual, predicted
