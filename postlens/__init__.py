"""postlens: Spark-native labelling of social posts with a concept-expanded class dictionary.

The package reads collected posts, a seed dictionary, stopword lists and a
concept-graph edge list as DataFrames; cleans and tokenises text; expands the
dictionary through the concept graph; labels every post with the classes whose
terms it matches exactly or approximately; and turns labelled posts into TF-IDF
features and logistic-regression classifiers.

Layout:
  functions/  column expressions (text folding, tokens, concept URIs, similarity)
  sources/    table readers and the tweet-to-post projection
  sinks/      CSV / JSON / table writers
  operators/  DataFrame -> DataFrame building blocks (dictionary, matching, dataset, search, stemming)
  plans/      end-to-end jobs over a folder of input tables
  streaming/  Structured Streaming versions of the labelling and ingest jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
