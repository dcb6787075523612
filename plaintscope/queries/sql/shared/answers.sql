-- Every scored row of the log, once for each test view that it is in.
SELECT model_name, test_view, actual, predicted, if(test_view = 'weighted', filings, 1) AS weight
FROM (SELECT *, unnest(['balanced', 'unique', 'weighted']) AS test_view FROM holdout_log)
WHERE actual IN (SELECT label FROM class_labels) AND filings >= 1 AND (in_balanced OR test_view <> 'balanced')
