"""Text corpus preparation for language-model training: filtering, deduplication, sanitisation and packaging.

The operators read a table with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and ``html``. Unless
documented otherwise:

* All input rows and columns are returned, plus the output columns, which overwrite input columns of the same name.
* Null text is treated as an empty string. Ids may be null or duplicated, and duplicate rows get identical results.
* An empty input produces an empty result with the usual schema.
* Reused intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
