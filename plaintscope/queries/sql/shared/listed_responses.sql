SELECT DISTINCT response FROM facts
WHERE response IN (
    'Closed with explanation', 'Closed with non-monetary relief', 'Closed with monetary relief',
    'Closed without relief', 'Closed with relief', 'Closed', 'In progress', 'Untimely response'
)
