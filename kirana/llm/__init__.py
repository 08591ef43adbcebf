"""Operators that prepare text for training language models.

Each module holds one operator and the job that runs it over stored tables:

* ``html_text``    main text of web pages
* ``warc``         web archives: writing, reading, segment reassembly
* ``mixing``       mixing sources to target weights
* ``packing``      packing documents into fixed-length token sequences
* ``language``     language identification
* ``toxicity``     toxicity scores from the nearest labelled examples
* ``passages``     removal of passages that occurred before
* ``fingerprints`` MinHash fingerprints of documents
* ``vectors``      near-duplicate embeddings
* ``simhash``      near-duplicate documents by SimHash
* ``manifest``     Merkle manifest of a table, with proofs for its documents
* ``spelling``     spelling variants and their usual forms
* ``search``       exact search for the largest inner products

``arrow_text`` (word and window hashes over Arrow text columns), ``components``
(connected components) and ``storage`` (tables in the shared folder) serve them.
"""
