SELECT unnest(['Credit reporting', 'Debt collection', 'Mortgage', 'Credit card']) AS label
