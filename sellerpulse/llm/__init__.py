"""Operators that prepare text for training language models.

Each module holds one operator over a table of texts: token counts, exact and
near duplicates, sampled segmentation, URL verdicts, chat formatting, web
archives, language identification, resharding and benchmark decontamination.
``jobs`` runs them over a folder of tables.
"""
