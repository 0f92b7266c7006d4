"""Operators that turn crawled pages into training text for language models.

Documents have the columns `doc_id` and `text`, pages have `page_id`, `url` and `html`, and
conversation turns have `conv_id`, `turn`, `role` and `text`.
Nothing else in the library depends on this package.
"""
