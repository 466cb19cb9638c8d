"""Text-corpus operators: language, quality, toxicity, privacy, de-duplication, mixing and token output.

Every operator takes a ``documents`` frame (``doc_id``, ``text``, ``lang``, ``source``, ...)
and reads only the columns it needs, so further columns never clash.  A null text counts
as an empty one, and repeated rows each get their own result unless an operator says otherwise.
"""
