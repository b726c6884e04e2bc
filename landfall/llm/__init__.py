"""Corpus preparation for LLM training: filtering, deduplication, decontamination and mixing.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, null text is treated as an empty string, empty input produces empty output, and extra
columns never affect the result, regardless of their names.
"""
