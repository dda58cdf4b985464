"""Training-data jobs over raw documents, pages, conversations and embeddings.

Each module holds one operator with its own general interface and, at its end, a thin
query of ``(spark, folder)`` that applies it to a whole landed table.
"""
