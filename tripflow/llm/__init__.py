"""Training-data operations over tables of documents, pages, conversations and vectors."""
