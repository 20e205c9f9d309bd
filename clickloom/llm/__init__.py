"""Text corpus preparation for language-model training: search, filtering, deduplication, formatting and mixing.

Document operators return their input rows with added columns and follow the same conventions: null text is treated
as empty, text is never truncated, each duplicate row gets a result, other columns pass through, and an output column
replaces any input column of the same name.
"""
