"""Preparing text corpora for language-model training: cleaning, filtering, deduplication,
decontamination, chat formatting, archives and tokenisation, as Spark jobs."""
