"""Chi-square term selection on Spark.

Find the words that best distinguish the categories of a labelled text
corpus: read JSON-lines review files or any DataFrame, case-fold and tokenise
the text, remove stopwords, count documents per term and category, score each
observed pair with a 2x2 chi-square statistic and keep a deterministic top k
per category, a merged dictionary and a text report.
"""

from termselect.plans.term_selection import select_terms

__all__ = ["select_terms"]
