"""Prepare a text corpus for training language models.

| Task | Module |
| --- | --- |
| Identify languages | ``languages`` |
| Remove exact duplicates, near duplicates and repeated spans | ``exact_copies``, ``near_copies``, ``repeated_spans`` |
| Score quality with heuristics or a supervised model | ``quality_rules``, ``quality_model`` |
| Apply dated blocklists to crawled pages | ``url_lists`` |
| Pseudonymize personal data (PII) | ``pseudonyms`` |
| Tokenize and pack related documents into sequences | ``tokenization``, ``packing`` |

*Documents* are a DataFrame with a bigint ``doc_id`` and a string ``text``. All operators follow these conventions:

- Text is never truncated, and null text is treated as an empty string.
- Empty input produces an empty result with the usual schema.
- Operators that return their input columns pass extra columns through unchanged, but an added column overwrites one
  of the same name. Operators that return a report ignore extra columns.
- Results do not depend on input partitioning or row order. Some operators read the input more than once, so
  materialize expensive or nondeterministic inputs to a table first.

See ``queries`` for examples that run each operator on a directory of tables.
"""
