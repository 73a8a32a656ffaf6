"""Turn web pages and raw documents into a training corpus for language models.

Every operator takes DataFrames and returns one. Documents need `doc_id` (long) and `text`; pages
need `page_id`, `url` and `html`. Other input columns never affect a result, whatever their names.
Nothing else in the library depends on this subpackage.
"""
