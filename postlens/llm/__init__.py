"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator and the job that applies it to a folder of tables:

* ``cover_tree``   exact top-k vectors by inner product
* ``id_files``     token ids in compact integer-coded files
* ``secrets``      credentials and random-looking keys in texts
* ``token_counts`` token counts under a unigram piece model
* ``licenses``     license statements found by their templates
* ``quality``      quality verdicts from rules that vote
* ``toxicity``     toxicity scores from boosted trees
* ``packing``      documents packed into fixed-length training sequences
* ``near_copies``  groups of documents with nearly the same n-grams
* ``language``     languages of texts by error-correcting output codes
* ``token_alignment``  tokens of two tokenizers that stand for the same bytes
* ``periodic_runs``    stretches of words that repeat with a period
* ``mixing``       repetition of documents to reach source weights
"""
