SELECT test_view,
    sum(correct) FILTER (model_name = 'logistic') / sum(support) FILTER (model_name = 'logistic') AS logistic,
    sum(correct) FILTER (model_name = 'linear_svm') / sum(support) FILTER (model_name = 'linear_svm') AS linear_svm
FROM (VALUES ('balanced'), ('unique'), ('weighted')) wanted (test_view) LEFT JOIN class_scores USING (test_view)
GROUP BY test_view
