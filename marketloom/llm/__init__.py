"""Corpus preparation: the operators that turn raw documents, pages, vectors and
conversations into training data, each as a Spark job."""
