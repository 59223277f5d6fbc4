"""Preparation of text corpora for language-model training: token counts, duplicate
removal, source mixing, search, filtering, token files, language identification and
packing, each as a Spark job over whole tables."""
