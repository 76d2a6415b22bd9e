"""Ready-made jobs over a folder of review tables.

Every function here takes a SparkSession and the folder holding the tables
(``reviews``, ``review_lines``, ``stopword_lines``, ``documents``, ``labels``,
one Parquet file or folder each) and returns a DataFrame. They are the
library's entry points for the common questions a data team asks of a
labelled review corpus; each composes the operators of ``termselect``.

Stage tables and written files go to a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termselect.functions.chisq import exact_chi_square_col, p_value_col
from termselect.functions.tokens import raw_tokens, term_set
from termselect.operators import approx as A
from termselect.operators import counts as C
from termselect.operators import selection as S
from termselect.operators.neighbours import collocations as _collocations
from termselect.operators.report import category_lines as _category_lines
from termselect.operators.report import report as _report
from termselect.operators.scoring import (
    chi_square,
    contingency,
    drop_degenerate,
    join_corpus_totals,
    over_represented,
    attach_term_totals,
)
from termselect.operators import text as T
from termselect.operators.text import class_label, labeled_documents
from termselect.plans.classifier import train_and_evaluate
from termselect.plans.dictionary_size import accuracy_by_dictionary_size as _accuracy_by_dictionary_size
from termselect.plans.erasure import erase_reviewers, save_corpus
from termselect.plans.features import save_features
from termselect.plans.matching import helpful_votes, suggest_categories
from termselect.plans.matching import term_evidence as _term_evidence
from termselect.plans.materialize import materialize, scratch_path, spread
from termselect.plans.phrase_selection import select_terms_and_phrases
from termselect.plans.spelling import select_terms_by_spelling
from termselect.plans.stability import selection_stability as _selection_stability
from termselect.plans.staged import (
    StageFolders,
    count_stage,
    report_stage,
    run_term_selection,
    score_stage,
    scores_from_counts,
    top_stage,
)
from termselect.plans.term_selection import counted_pairs, score_documents, select_terms, split_counted
from termselect.plans.trends import rising_terms as _rising_terms
from termselect.sources.report_file import read_report, write_report
from termselect.sources.review_lines import quarantine_review_lines, scan_reviews, typed_reviews
from termselect.sources.stages import COUNTS_SCHEMA, completed_attempt, load_stage, mark_complete, new_attempt, save_stage
from termselect.sources.stopwords import stopword_table, stopword_values

K = S.DEFAULT_K


# ---------------------------------------------------------------- inputs


TEXT_TABLES = ("reviews", "review_lines", "documents")


def table(spark: SparkSession, folder: str, name: str, for_text: bool = True) -> DataFrame:
    """One table of the folder.

    Tables whose text is tokenised or parsed (``for_text``) are spread over the
    number of partitions that the session sets, if it does (see ``spread``).
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if for_text and name in TEXT_TABLES else df


def stopword_list_table(spark: SparkSession, folder: str, list_name: str = "standard") -> DataFrame:
    """``word``: the named stopword list, trimmed, folded, distinct."""
    lines = table(spark, folder, "stopword_lines").filter(F.col("list_name") == list_name)
    return stopword_table(lines, "line")


_STOPWORD_CACHE: dict[tuple, list[str]] = {}


def _table_version(spark: SparkSession, path: str) -> tuple:
    """(modification time, size) of a table's files, to tell versions apart."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return fs.getFileStatus(p).getModificationTime(), summary.getLength(), summary.getFileCount()


def stopwords(spark: SparkSession, folder: str, list_name: str = "standard") -> list[str]:
    """The named stopword list as a bounded Python list, for use as a literal set.

    The list is read once per version of the stopword table (same path,
    modification time and size) and kept for later jobs of the session.
    """
    path = f"{folder.rstrip('/')}/stopword_lines.parquet"
    key = (path, list_name, *_table_version(spark, path))
    if key not in _STOPWORD_CACHE:
        _STOPWORD_CACHE[key] = stopword_values(stopword_list_table(spark, folder, list_name))
    return list(_STOPWORD_CACHE[key])


def reviews(spark: SparkSession, folder: str, for_text: bool = True) -> DataFrame:
    """The reviews table (spread as the session asks when its text will be processed)."""
    return table(spark, folder, "reviews", for_text)


def labeled(spark: SparkSession, folder: str, keep: list[str] | None = None, for_text: bool = True) -> DataFrame:
    """``category, text`` of every review (plus ``keep`` columns)."""
    return labeled_documents(reviews(spark, folder, for_text), "review_text", "category", keep=keep)


def review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``category, term`` per review and distinct term, standard stopwords."""
    return C.document_terms(labeled(spark, folder), stopwords(spark, folder))


# ---------------------------------------------------------------- labels and text


def labeled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every review's id, class label and text, with the defaults for missing or padded values."""
    return labeled(spark, folder, keep=["review_id"], for_text=False)


def category_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How raw category values map to class labels, with row counts."""
    raw = reviews(spark, folder, for_text=False).groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("n_rows"))
    return raw.select("raw_category", class_label("raw_category").alias("label"), "n_rows")


def repeated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids delivered more than once, with their number of copies."""
    return (
        reviews(spark, folder, for_text=False)
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
    )


def case_fold_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every review's text with full Unicode case folding."""
    return T.fold_case(reviews(spark, folder).select("review_id", "review_text"), "review_text", "text").select(
        "review_id", "text"
    )


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every review's raw tokens: folded text cut at separators, repeats kept."""
    return T.tokenize(reviews(spark, folder).select("review_id", "review_text"), "review_text").select(
        "review_id", "tokens"
    )


def drop_short_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens without the one-character ones."""
    return T.drop_short_tokens(tokenize_reviews(spark, folder))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without the standard stopwords, order and repeats kept."""
    return T.remove_stopwords(drop_short_tokens(spark, folder), stopwords(spark, folder))


def distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's tokens once, in order of first occurrence."""
    return T.distinct_tokens(remove_stopwords(spark, folder))


def preprocess_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every review's class label and its terms, in first-seen order."""
    return T.preprocess(labeled(spark, folder, keep=["review_id"]), stopwords(spark, folder))


def review_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review and distinct term, with the review's label."""
    return T.postings(preprocess_reviews(spark, folder))


def stopword_list(spark: SparkSession, folder: str) -> DataFrame:
    """The standard stopword list: trimmed, folded, distinct words."""
    return stopword_list_table(spark, folder, "standard")


# ---------------------------------------------------------------- counts


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """The number of reviews, term-free and repeated ones included."""
    return C.corpus_size(reviews(spark, folder, for_text=False))


def category_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per class label."""
    return C.category_sizes(labeled(spark, folder, for_text=False))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per class label, with the corpus size on every row."""
    return C.corpus_totals(labeled(spark, folder, for_text=False))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """For every term, the reviews containing it."""
    return C.document_frequency(review_terms(spark, folder))


def category_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """For every observed term and category, the reviews of the category containing it."""
    return C.category_document_frequency(review_terms(spark, folder))


def count_families(spark: SparkSession, folder: str) -> DataFrame:
    """All four document counts (N, per category, per term, per pair) in one table."""
    return C.count_families(labeled(spark, folder), stopwords(spark, folder))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct terms per category and in the whole corpus."""
    docs = labeled(spark, folder)
    terms = C.document_terms(docs, stopwords(spark, folder))
    return C.vocabulary_size(terms, C.category_sizes(labeled(spark, folder, for_text=False)))


def frequent_terms(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n terms in most reviews (no stopwords removed): rank, term, n_t, share."""
    docs = labeled(spark, folder)
    df = C.document_frequency(C.document_terms(docs, []))
    top = df.orderBy(F.col("n_t").desc(), F.col("term").asc()).limit(n)
    total = C.corpus_size(reviews(spark, folder, for_text=False)).scalar()
    # A window over the n kept rows only (after the global top-n).
    w = Window.orderBy(F.col("n_t").desc(), F.col("term").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "n_t", (F.col("n_t") / total).alias("share")
    )


# ---------------------------------------------------------------- joins and scores


def _counted(spark: SparkSession, folder: str):
    return split_counted(counted_pairs(labeled(spark, folder), stopwords(spark, folder)))


def term_count_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed pair with its term's document frequency."""
    pairs = materialize(C.category_document_frequency(review_terms(spark, folder)))
    return attach_term_totals(pairs).select("term", "category", "n_tc", "n_t")


def corpus_totals_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed pair with its four counts (degenerate pairs included)."""
    observed, totals = _counted(spark, folder)
    return join_corpus_totals(observed, totals)


def degenerate_pair_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Observed pairs whose 2x2 table can be scored."""
    return drop_degenerate(corpus_totals_join(spark, folder))


def contingency_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The 2x2 table of document counts of every observed pair."""
    return contingency(corpus_totals_join(spark, folder))


def _scores(spark: SparkSession, folder: str, keep_counts: bool = False) -> DataFrame:
    return score_documents(labeled(spark, folder), stopwords(spark, folder), keep_counts=keep_counts)


def chi_square_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chi-square score of every observed, scorable pair."""
    return _scores(spark, folder).select("category", "term", "chi2")


def term_p_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every score with its p-value under independence (one degree of freedom)."""
    return _scores(spark, folder).select("category", "term", "chi2", p_value_col("chi2").alias("p_value"))


def top_terms_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The 75 best terms of each category, by exact score then term."""
    return S.top_terms(_scores(spark, folder), K)


def positive_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 75 best terms of each category among those over-represented in it."""
    return S.top_terms(over_represented(_scores(spark, folder, keep_counts=True)), K)


def term_selection_from_reviews(
    spark: SparkSession, folder: str, text_col: str = "review_text", category_col: str = "category", k: int = K
) -> DataFrame:
    """Term selection on the reviews with chosen text and class columns."""
    return select_terms(reviews(spark, folder), text_col, category_col, stopwords(spark, folder), k)


# ---------------------------------------------------------------- selected terms


def _top(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(top_terms_per_category(spark, folder))


def merged_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct selected terms of all categories."""
    return S.dictionary(_top(spark, folder))


def category_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's report line."""
    return _category_lines(_top(spark, folder))


def full_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report lines: categories in code-point order, then the dictionary."""
    return _report(_top(spark, folder))


def shared_dictionary_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Selected terms shared by two or more categories."""
    return S.shared_terms(_top(spark, folder))


def category_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared selected terms and Jaccard index of every pair of categories."""
    return S.category_pair_overlap(_top(spark, folder))


def dictionary_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of every category containing every dictionary term, zeros included."""
    docs = labeled(spark, folder)
    counted = counted_pairs(docs, stopwords(spark, folder))
    observed, totals = split_counted(counted)
    top = materialize(S.top_terms(chi_square(join_corpus_totals(observed, totals)), K))
    return S.dictionary_category_profile(top, observed, totals)


def dictionary_size_budget(spark: SparkSession, folder: str, budget: int = 1000) -> DataFrame:
    """The largest per-category cut whose dictionary stays within the budget."""
    return S.dictionary_size_budget(materialize(_scores(spark, folder)), budget)


def report_file(spark: SparkSession, folder: str) -> DataFrame:
    """The report written as one text file and read back."""
    out = scratch_path(spark, "report")
    write_report(_report(_top(spark, folder)), out)
    return read_report(spark, out)


# ---------------------------------------------------------------- using the selected terms


def review_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every review encoded by the numbers of the dictionary terms it contains."""
    encoded, _ = save_features(reviews(spark, folder), stopwords(spark, folder), scratch_path(spark, "features"), keep=["review_id"])
    return encoded


def missing_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every review that has none, by the terms typical of each category."""
    return suggest_categories(reviews(spark, folder), stopwords(spark, folder))


def term_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The most helpful review behind every selected term, for editors to judge it by."""
    return _term_evidence(reviews(spark, folder), helpful_votes(), stopwords(spark, folder))


def selection_stability(spark: SparkSession, folder: str, n_folds: int = 5) -> DataFrame:
    """How often each selected term is selected again with a fifth of the reviews left out."""
    fold = F.pmod("review_id", F.lit(n_folds)).cast("int")
    return _selection_stability(reviews(spark, folder), fold, n_folds, stopwords(spark, folder))


def collocations(spark: SparkSession, folder: str, min_pairs: int = 5) -> DataFrame:
    """Words that follow each other in the reviews more often than chance."""
    return _collocations(tokenize_reviews(spark, folder), stopword_list_table(spark, folder), min_pairs=min_pairs)


def phrase_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The top terms with fixed phrases of two words competing with single words."""
    return select_terms_and_phrases(reviews(spark, folder), stopwords(spark, folder))


def spelling_merged_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The top terms with misspelt words counted as the words they stand for."""
    return select_terms_by_spelling(reviews(spark, folder), stopwords(spark, folder))


def name_free_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The top terms with every word of every reviewer's name left out, so that they name nobody."""
    names = reviews(spark, folder).select(F.explode(raw_tokens("reviewer_name")).alias("word"))
    words = names.unionByName(stopword_list_table(spark, folder)).distinct()
    return S.top_terms(score_documents(labeled(spark, folder), stopword_table=words), K)


def reviewer_erasure(spark: SparkSession, folder: str, last_letter: str = "7") -> DataFrame:
    """The document counts after the reviewers whose id ends in a letter have withdrawn."""
    words, corpus = stopwords(spark, folder), scratch_path(spark, "corpus")
    save_corpus(reviews(spark, folder), words, corpus)
    withdrawn = reviews(spark, folder, for_text=False).select("reviewer_id").where(F.col("reviewer_id").endswith(last_letter))
    return erase_reviewers(spark, corpus, withdrawn, words)


def huge_corpus_selection(spark: SparkSession, folder: str, n_docs: int = 150_000_000_000) -> DataFrame:
    """The top terms from saved counts as large as those of a corpus of 150 billion documents."""
    counts = materialize(count_families(spark, folder))
    times = F.floor(F.lit(n_docs) / counts.where("kind = 'N'").select("n_docs").scalar()).cast("long")
    saved = materialize(counts.withColumn("n_docs", F.col("n_docs") * times))
    top = S.rank_scores(scores_from_counts(saved, keep_counts=True), k=K)
    return top.select("category", "term", exact_chi_square_col("n_tc", "n_t", "n_c", "n").alias("chi2"), F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- other classes and subsets


def _day(col: str = "unix_review_time"):
    """UTC day of a time in seconds since 1970."""
    return F.date_from_unix_date(F.floor(F.col(col) / 86400).cast("int"))


def _year(col: str = "unix_review_time"):
    """UTC calendar year of a time in seconds since 1970."""
    return F.year(_day(col)).cast("int")


def rising_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a category's reviews suddenly use more often than in the year before."""
    return _rising_terms(reviews(spark, folder), _day(), stopwords(spark, folder))


def rating_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that best tell the star ratings apart."""
    overall = F.col("overall")
    whole = ~F.isnan(overall) & (F.abs(overall) < F.lit(1e18)) & (overall == F.floor(overall))
    rating = (
        F.when(overall.isNull(), F.lit(None).cast("string"))
        .when(whole, F.floor(overall).cast("long").cast("string"))
        .otherwise(overall.cast("string"))
    )
    df = reviews(spark, folder).withColumn("rating", rating)
    top = select_terms(df, "review_text", "rating", stopwords(spark, folder), K)
    return top.select(F.col("category").alias("rating"), "term", "chi2", "rank")


def helpfulness_class(helpful: str = "helpful"):
    """``helpful``, ``unhelpful`` or ``unrated`` from ``[helpful votes, total votes]``.

    A review is helpful when at least half of its votes found it helpful, and
    unrated when it has no votes (or no vote counts).
    """
    votes = F.col(helpful).getItem(0)
    total = F.col(helpful).getItem(1)
    return (
        F.when(total.isNull() | votes.isNull() | (total <= 0), F.lit("unrated"))
        .when(votes * 2 >= total, F.lit("helpful"))
        .otherwise(F.lit("unhelpful"))
    )


def helpfulness_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that set reviews readers found helpful apart from unhelpful and unrated ones."""
    df = reviews(spark, folder).withColumn("helpfulness", helpfulness_class())
    top = select_terms(df, "review_text", "helpfulness", stopwords(spark, folder), K)
    return top.select(F.col("category").alias("helpfulness"), "term", "chi2", "rank")


def product_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Product-specific vocabulary: term selection with the product (asin) as the class.

    One product holds about a tenth of the reviews; counts are combined
    map-side and the per-product top-k is cut before the shuffle, so the large
    product does not gather its postings in one task.
    """
    top = select_terms(reviews(spark, folder), "review_text", "asin", stopwords(spark, folder), K)
    return top.select(F.col("category").alias("asin"), "term", "chi2", "rank")


def summary_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Term selection on review titles instead of bodies."""
    return select_terms(reviews(spark, folder), "summary", "category", stopwords(spark, folder), K)


def yearly_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Independent term selections for each review year."""
    df = reviews(spark, folder).withColumn("year", _year())
    return select_terms(df, "review_text", "category", stopwords(spark, folder), K, by=["year"]).select(
        "year", "category", "term", "chi2", "rank"
    )


def deduplicated_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Term selection counting each re-delivered review once.

    Copies share their id and are identical, so each review is reduced to its
    label and term set first and the copies are dropped afterwards: the
    shuffle by review id carries term sets, not the raw text.
    """
    words = stopwords(spark, folder)
    docs = labeled(spark, folder, keep=["review_id"]).select(
        "review_id", "category", term_set("text", words).alias("terms")
    )
    unique = docs.dropDuplicates(["review_id"])
    return S.top_terms(score_documents(unique, words, tokens_col="terms"), K)


def sampled_term_selection(spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Term selection on a random sample of reviews, for fast exploration."""
    df = reviews(spark, folder).sample(fraction=fraction, seed=seed)
    return select_terms(df, "review_text", "category", stopwords(spark, folder), K)


def dictionary_drift(spark: SparkSession, folder: str, before: int = 2012, after: int = 2013) -> DataFrame:
    """Dictionary terms that entered or left between two review years."""
    df = reviews(spark, folder).withColumn("year", _year()).filter(F.col("year").isin(before, after))
    top = materialize(select_terms(df, "review_text", "category", stopwords(spark, folder), K, by=["year"]))
    return S.dictionary_drift(top.filter(F.col("year") == before), top.filter(F.col("year") == after))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def language_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The terms that best tell the languages of the document collection apart."""
    return select_terms(_documents(spark, folder), "text", "lang", [], K)


def source_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The terms that best tell the sources of the document collection apart."""
    return select_terms(_documents(spark, folder), "text", "source", [], K)


def quality_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Two-class selection: terms that separate high- and low-quality documents.

    Documents are reduced to their term sets before the join with the labels,
    so the join moves term sets rather than raw text; it keeps only labelled
    documents.
    """
    docs = _documents(spark, folder).select("doc_id", term_set("text", []).alias("terms"))
    labels = table(spark, folder, "labels").select("doc_id", class_label(F.col("quality").cast("string")).alias("category"))
    labelled = docs.join(labels, "doc_id", "inner")
    return S.top_terms(score_documents(labelled, [], tokens_col="terms"), K)


# ---------------------------------------------------------------- raw lines and stages


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw review lines (spread as the session asks for parsing)."""
    return table(spark, folder, "review_lines")


def review_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed review records of the raw lines: id, label, text."""
    return scan_reviews(review_lines(spark, folder), keep_columns=["line_id"])


def review_scan_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """As review_scan, keeping empty objects and using '' for a missing label."""
    return scan_reviews(review_lines(spark, folder), keep_columns=["line_id"], keep_empty=True)


def review_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Skipped raw lines with their reason, written to their own table."""
    out = scratch_path(spark, "quarantine")
    quarantine_review_lines(review_lines(spark, folder), keep_columns=["line_id", "file_name", "line_no"]).write.parquet(out)
    return spark.read.parquet(out)


def review_lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review table and quarantine table written from the raw lines."""
    root = scratch_path(spark, "ingest")
    lines = review_lines(spark, folder)
    typed_reviews(lines, keep_columns=["line_id"]).write.parquet(f"{root}/reviews")
    quarantine_review_lines(lines, keep_columns=["line_id", "file_name", "line_no"]).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/reviews")


def preview_reviews(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first n kept records in file order, preprocessed."""
    kept = scan_reviews(review_lines(spark, folder), keep_columns=["line_id", "file_name", "line_no"])
    first = T.preview(kept, ["file_name", "line_no"], n, stopwords(spark, folder))
    return first.select("line_id", "category", "tokens")


def _job(spark: SparkSession, folder: str) -> tuple[StageFolders, DataFrame, list[str]]:
    return StageFolders(scratch_path(spark, "job")), review_lines(spark, folder), stopwords(spark, folder)


def count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1 of the job: count the raw lines in one scan and save the counts table."""
    folders, lines, words = _job(spark, folder)
    return count_stage(spark, lines, words, folders)


def chi_square_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2: score from the saved counts table and save the scores."""
    folders, lines, words = _job(spark, folder)
    count_stage(spark, lines, words, folders)
    return score_stage(spark, folders).select("category", "term", "chi2")


def top_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3: the 75 best terms per category from the saved scores."""
    folders, lines, words = _job(spark, folder)
    count_stage(spark, lines, words, folders)
    score_stage(spark, folders)
    return top_stage(spark, folders, K)


def report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 4: the report file written from the saved top-k table, read back."""
    folders, lines, words = _job(spark, folder)
    count_stage(spark, lines, words, folders)
    score_stage(spark, folders)
    top_stage(spark, folders, K)
    return report_stage(spark, folders)


def term_selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw lines and stopwords to the report file."""
    folders, lines, words = _job(spark, folder)
    return run_term_selection(spark, lines, words, folders.root, K)


def term_selection_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The job stopped after its scores stage, then restarted in the same folder."""
    folders, lines, words = _job(spark, folder)
    run_term_selection(spark, lines, words, folders.root, K, stop_after="scores")
    return run_term_selection(spark, lines, words, folders.root, K)


# ---------------------------------------------------------------- incremental counts

BATCH_CUTOFF = datetime(2014, 8, 16, tzinfo=timezone.utc)


def _batches(spark: SparkSession, folder: str, cutoff: datetime = BATCH_CUTOFF) -> tuple[DataFrame, DataFrame]:
    df = reviews(spark, folder)
    edge = F.lit(cutoff).cast("timestamp")
    return df.filter(F.col("ingested_at") < edge), df.filter(~(F.col("ingested_at") < edge))


def merge_into_saved_counts(spark: SparkSession, counts_dir: str, new_counts: DataFrame) -> DataFrame:
    """Upsert new counts into the saved counts table; publish only a complete merge.

    The merged table is written to a new attempt folder and becomes the saved
    table when the completion marker moves to it, so readers see either the
    old or the new table, never a half-merged one.
    """
    saved = load_stage(spark, counts_dir, COUNTS_SCHEMA)
    merged = C.merge_counts(saved, new_counts)
    name, out = new_attempt(counts_dir)
    merged.write.parquet(out)
    mark_complete(spark, counts_dir, name)
    return load_stage(spark, counts_dir, COUNTS_SCHEMA)


def count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of a first batch saved, then a new batch merged into them."""
    old, new = _batches(spark, folder)
    words = stopwords(spark, folder)
    counts_dir = scratch_path(spark, "counts")
    save_stage(C.count_families(labeled_documents(old), words), counts_dir)
    return merge_into_saved_counts(spark, counts_dir, C.count_families(labeled_documents(new), words))


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines changed by the new batch: the report of the saved counts against the merged one.

    Before publishing a new dictionary, a reviewer sees which category lines
    (and whether the dictionary line) the newly arrived reviews changed.
    """
    from termselect.operators.report import report_changes as _report_changes

    old, new = _batches(spark, folder)
    words = stopwords(spark, folder)
    counts_dir = scratch_path(spark, "counts")
    save_stage(C.count_families(labeled_documents(old), words), counts_dir)
    before = materialize(S.top_terms(scores_from_counts(load_stage(spark, counts_dir, COUNTS_SCHEMA)), K))
    merged = merge_into_saved_counts(spark, counts_dir, C.count_families(labeled_documents(new), words))
    after = materialize(S.top_terms(scores_from_counts(merged), K))
    return _report_changes(before, after)


def incremental_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Top terms rescored from merged counts, without recounting old reviews."""
    merged = count_merge(spark, folder)
    return S.top_terms(scores_from_counts(merged), K)


# ---------------------------------------------------------------- approximate and learned


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequencies from a count-min sketch (never below the truth)."""
    words = stopwords(spark, folder)
    return A.approx_document_frequency(labeled(spark, folder).select(term_set("text", words).alias("tokens")))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct terms per category estimated with HyperLogLog."""
    docs = labeled(spark, folder)
    sizes = C.category_sizes(labeled(spark, folder, for_text=False))
    return A.approx_vocabulary_size(C.document_terms(docs, stopwords(spark, folder)), sizes)


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Top terms per category scored from count-min estimates."""
    docs = labeled(spark, folder)
    totals = C.corpus_totals(labeled(spark, folder, for_text=False))
    scores = A.approx_pair_scores(C.document_terms(docs, stopwords(spark, folder)), totals)
    return S.top_terms(scores, K)


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of naive Bayes on the selected dictionary terms."""
    return train_and_evaluate(reviews(spark, folder), stopwords=stopwords(spark, folder))


def accuracy_by_dictionary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy with dictionaries of 5 to 200 terms per category; a fifth of the reviews is for testing."""
    return _accuracy_by_dictionary_size(reviews(spark, folder), F.pmod("review_id", F.lit(5)) == 0, stopwords(spark, folder))
