SELECT model_name, test_view, sum(weight)::BIGINT AS support,
    if(test_view = 'balanced', 0.25, sum(if(actual = 'Credit reporting', weight, 0)) / support) AS baseline_accuracy
FROM answers
GROUP BY model_name, test_view
