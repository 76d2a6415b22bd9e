"""How many terms per category a classifier needs."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termselect.functions.tokens import term_set
from termselect.operators.selection import top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import materialize
from termselect.plans.term_selection import score_documents

SIZES = (5, 25, 75, 200)


def accuracy_by_dictionary_size(
    df: DataFrame,
    is_test: Column,
    stopwords: list[str] | None = None,
    text_col: str = "review_text",
    category_col: str = "category",
    sizes: tuple[int, ...] = SIZES,
) -> DataFrame:
    """``k, n_terms, n_without, accuracy``: one row for each number of terms per category.

    Terms are selected and naive Bayes is trained on the rows that are not for testing.
    ``n_terms`` is the size of the dictionary, ``n_without`` the number of test rows with
    none of its terms and ``accuracy`` the share of test rows whose category is predicted
    right. Rows without a category are left out. The text is tokenised once; the smaller
    dictionaries are the first ranks of the largest. There must be rows to train on, of
    two categories at least. Without rows for testing the accuracy is null.
    """
    docs = labeled_documents(df.withColumn("is_test", is_test).where(F.col(category_col).isNotNull()), text_col, category_col, keep=["is_test"])
    docs = materialize(docs.where("category <> ''").select("category", "is_test", term_set("text", stopwords or []).alias("tokens")))
    train, test = docs.where("not is_test"), docs.where("is_test")
    top = materialize(top_terms(score_documents(train, tokens_col="tokens"), max(sizes)))
    # The dictionary has at most k terms per category.
    best = {r.term: r.best for r in top.groupBy("term").agg(F.min("rank").alias("best")).collect()}
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)

    def measure(k: int) -> DataFrame:
        words = sorted(t for t, rank in best.items() if rank <= k)
        vectorizer = CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="features", binary=True)
        model = NaiveBayes(modelType="multinomial").fit(vectorizer.transform(indexer.transform(train)))
        named = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
        predicted = named.transform(model.transform(vectorizer.transform(test)))
        return predicted.agg(
            F.lit(k).alias("k"),
            F.lit(len(words)).cast("long").alias("n_terms"),
            F.count_if(~F.exists("tokens", lambda t: F.coalesce(t.isin(words), F.lit(False)))).alias("n_without"),
            F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
        )

    return reduce(DataFrame.unionByName, map(measure, sizes))
