"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and the named job that
applies it to the ``documents`` (or ``conversations``) table of a folder:

* ``bpe``         - byte-pair encoding and decoding with a pair occurrence index.
* ``scoring``     - language-model scores by prediction by partial matching.
* ``secrets``     - credential findings, false positives removed by a random forest.
* ``packing``     - training sequences of power-of-two length, one document each.
* ``quotes``      - conversations rebuilt from messages that quote each other.
* ``pii``         - personal data found from anchors by local parsers.
* ``imatch``      - fingerprints over randomised lexicon subsets.
* ``exact_dedup`` - exact copies by naming text blocks.
* ``near_dedup``  - near copies by consistent weighted sampling.
* ``toxicity``    - a character n-gram classifier.
* ``warc``, ``capture_index`` - web archives, and an index that finds records by address.
* ``alignment``   - how the tokens of two tokenizers line up.
* ``whitening``   - embeddings on their leading components.
"""
