"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, every operator

* treats null text as empty and never truncates long text;
* accepts null and duplicate ids, and returns a result for every input row, including duplicates;
* returns an empty result with the usual schema for empty input;
* overwrites input columns that share a name with an output column, and ignores other columns.

Nothing else in the library depends on this package.
"""
