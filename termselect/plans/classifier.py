"""Predicting a review's category from its selected dictionary terms.

The selected terms are a feature selection: a classifier that sees only the
dictionary terms of a review should still tell the categories apart. Terms
are selected on the training reviews only; a multinomial naive Bayes model
(Spark MLlib) is trained on binary term-presence vectors and scored on the
held-out reviews.

Reviews are split by a hash of their id, so every copy of a re-delivered
review falls on the same side and no test review is also a training review.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.functions.tokens import term_set
from termselect.operators.selection import DEFAULT_K, dictionary
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import materialize
from termselect.plans.term_selection import score_documents
from termselect.operators.selection import top_terms


def held_out(df: DataFrame, id_col: str, test_share_pct: int = 20) -> DataFrame:
    """Add ``is_test``: a stable split on the hash of the id."""
    return df.withColumn("is_test", F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < test_share_pct)


def train_and_evaluate(
    df: DataFrame,
    id_col: str = "review_id",
    text_col: str = "review_text",
    category_col: str = "category",
    stopwords: list[str] | None = None,
    k: int = DEFAULT_K,
    smoothing: float = 1.0,
) -> DataFrame:
    """One row: training and test sizes, dictionary size and test accuracy."""
    docs = materialize(
        held_out(labeled_documents(df, text_col, category_col, keep=[id_col]), id_col).withColumn(
            "tokens", term_set("text", stopwords or [])
        )
    )
    train = docs.filter(~F.col("is_test"))
    test = docs.filter(F.col("is_test"))
    top = top_terms(score_documents(train.select("category", "text"), stopwords), k)
    # The dictionary has at most k terms per category.
    vocab = [r.term for r in dictionary(top).orderBy("term").collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features", binary=True)
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep").fit(train)
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(vectorizer.transform(indexer.transform(train)))
    predicted = model.transform(vectorizer.transform(indexer.transform(test)))
    predicted = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels).transform(predicted)
    return predicted.agg(
        F.lit(train.count()).alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.lit(len(vocab)).alias("n_features"),
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
    )
