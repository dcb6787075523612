SELECT * FROM corpus
