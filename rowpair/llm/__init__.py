"""Operators that prepare text corpora, embeddings, pages and chats for training language models."""
