"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Its operators take documents as a DataFrame
with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, null text is treated as
empty, text is never truncated, empty input produces empty output, and other columns are neither read
nor modified, regardless of their names.
"""
