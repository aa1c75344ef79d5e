"""Discover recurring problem topics in descriptions that no hashtag rule categorises.

A description combines phrases about the caller, the problem and the location, and a standard topic
model clusters on all three. Instead, this module represents each description by a single keyword:

- The problem phrase is the most informative part, so the best keyword is the one whose descriptions
  have the least residual information once the word and its frequent neighbours are accounted for.
- Where execution notes are available, words that predict the crews' actions take priority.

Keywords are merged into one topic if they predict the same actions or often co-occur in a
description. All counts are computed in Spark over the full text of every description and note.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expm1,
    expr,
    least,
    lit,
    log,
    log1p,
    lower,
    rank,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import plain_words, remove_hashtags
from gridorders.operators.components import connected_components, map_to_components
from gridorders.operators.joins import flag_membership, lookup, bloom_semi_join
from gridorders.operators.ordered import with_global_row_number
from gridorders.operators.rows import first_per_key, top_per_key
from gridorders.plans.notes import is_uncategorised
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import Saver, save_pass, scratch_tables

UNSPECIFIC_TOPIC = 0
UNSPECIFIC_NAME = "no specific problem named"

# Matches a capitalised word after a lowercase one, which is typical of street and person names.
_PROPER_NAME = r"(?<=\p{Ll} )\p{Lu}[\p{Ll}\p{M}]++(?! \p{Lu}\p{Ll})"
_CONTEXT_WINDOW = 5
_PHRASES_PER_TOPIC_NAME = 3


def _count(name: str) -> Column:
    return count("*").alias(name)


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per distinct `word`."""
    return df.withColumn("word", explode(array_distinct("words")))


def _count_distinct_orders(
    df: DataFrame, *keys: str, count_null: bool = False
) -> DataFrame:
    """Count distinct `orders` grouped by `keys`, which must be unique within each note.

    Only orders with multiple notes (flagged `several`) are deduplicated by order number. All other
    rows are pre-aggregated before the shuffle.
    """
    dedup_key = when(col("several"), col("order_no")).alias("order_no")
    increment = lit(1) if count_null else col("order_no").isNotNull().cast("int")
    order_count = F.sum(when(col("several"), increment).otherwise(col("count"))).alias(
        "orders"
    )
    return (
        df.groupBy(*keys, "several", dedup_key).count().groupBy(*keys).agg(order_count)
    )


def _build_vocabulary(notes: DataFrame, texts: DataFrame, min_orders: int) -> DataFrame:
    """Return frequent non-name words with document frequency (`texts`) and IDF (`information`)."""
    order_counts = _count_distinct_orders(
        _explode_words(notes), "word", count_null=True
    )
    frequent_words = order_counts.filter(col("orders") >= min_orders).select("word")
    occurrences = texts.select("names", explode(array_distinct("words")).alias("word"))
    name_ratio = avg(array_contains("names", col("word")).cast("int")).alias("as_name")
    non_names = (
        occurrences.groupBy("word")
        .agg(_count("texts"), name_ratio)
        .filter("as_name < 0.3")
    )
    idf = log(texts.count() / col("texts")).alias("information")
    return non_names.join(frequent_words, "word").select("word", "texts", idf)


def _keyword_contexts(texts: DataFrame) -> DataFrame:
    """Return each keyword occurrence's context window (`near`) and its index in it (`own`)."""
    occurrences = texts.selectExpr("*", "posexplode(words) AS (at, word)").filter(
        "word = key"
    )
    return occurrences.withColumn("own", least("at", lit(_CONTEXT_WINDOW))).selectExpr(
        "word",
        "own",
        f"slice(words, at - own + 1, own + 1 + {_CONTEXT_WINDOW}) AS near",
    )


def _count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Count the texts (`both`) where `word` and `other` share a window, including self-pairs.

    Each text emits a pair once and in canonical order, so only counts are shuffled.
    """
    pair_exprs = ", ".join(
        f"""zip_with(words, slice(words, {distance + 1}, size(words)),
            (a, b) -> concat(least(a, b), ' ', greatest(a, b)))"""
        for distance in range(_CONTEXT_WINDOW + 1)
    )
    pairs = texts.selectExpr(f"explode(array_distinct(concat({pair_exprs}))) AS pair")
    pair_counts = (
        pairs.groupBy("pair").agg(_count("both")).withColumn("pair", split("pair", " "))
    )
    symmetric = pair_counts.selectExpr(
        "both", "explode(array_distinct(array(pair, reverse(pair)))) AS p"
    )
    return symmetric.selectExpr("p[0] AS word", "p[1] AS other", "both")


def _explained_information(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the information `explained` by each `word` and its frequent neighbours."""
    cooccurrences = lookup(
        _count_cooccurrences(texts),
        vocabulary.select("word", "texts"),
        ["word"],
        "inner",
    )
    collocations = cooccurrences.filter("2 * both > texts")
    neighbour_idf = vocabulary.selectExpr("word AS other", "information")
    # Discount one text, since every occurrence trivially shares its neighbours with itself.
    explained = expr(
        "sum(if(word = other, 1, (both - 1) / texts) * information) AS explained"
    )
    return (
        lookup(collocations, neighbour_idf, ["other"], "inner")
        .groupBy("word")
        .agg(explained)
    )


def _representative_phrases(keyword_texts: DataFrame) -> DataFrame:
    """Pick each keyword's `wording`: the n-gram containing it whose repeats cover the most text.

    Most n-grams occur once, so they are counted by hash first and only the top ones by value.
    """
    with_starts = _keyword_contexts(keyword_texts).selectExpr(
        "*", "explode(sequence(0, own)) AS start"
    )
    spans = with_starts.selectExpr(
        "*", "explode(sequence(own + 1, size(near))) AS stop"
    )
    ngrams = spans.selectExpr("word", "slice(near, start + 1, stop - start) AS run")
    hashed = ngrams.withColumns({"hash": xxhash64("run"), "size": size("run")})
    coverage_window = Window.partitionBy("word").orderBy(
        expr("(1 - count) * size"), "size"
    )
    hash_counts = hashed.groupBy("word", "size", "hash").count()
    top_hashes = hash_counts.withColumn("place", rank().over(coverage_window)).filter(
        "place = 1"
    )
    ngram_counts = (
        bloom_semi_join(hashed, top_hashes, ["word", "hash"])
        .groupBy("word", "run")
        .count()
    )
    best_ngram = expr("max(struct((count - 1) * size(run), -size(run), run)).run")
    return ngram_counts.groupBy("word").agg(
        array_join(best_ngram, " ").alias("wording")
    )


def _count_word_actions(
    notes: DataFrame, vocabulary: DataFrame, min_orders: int
) -> DataFrame:
    """Count orders per description `word` and `action` (a frequent word in execution notes).

    Among orders with execution notes, `cases` counts those with the word, `both` counts those with
    the word and the action, and `usual` is the action's base rate.
    """
    with_actions = notes.filter("size(actions) > 0")
    exploded = with_actions.withColumn("action", explode("actions"))
    num_orders = with_actions.select("order_no").distinct().count()
    base_rates = (
        _count_distinct_orders(exploded, "action")
        .filter(col("orders") >= min_orders)
        .selectExpr("action", f"orders / {max(num_orders, 1)} AS usual")
    )
    word_counts = _count_distinct_orders(_explode_words(with_actions), "word").join(
        vocabulary.select("word"), "word"
    )
    return (
        _count_distinct_orders(_explode_words(exploded), "word", "action")
        .selectExpr("word", "action", "double(orders) AS both")
        .transform(lookup, base_rates, ["action"], "inner")
        .transform(
            lookup, word_counts.withColumnRenamed("orders", "cases"), ["word"], "inner"
        )
    )


def _classify_predictive_words(actions: DataFrame) -> DataFrame:
    """Flag words as predictive of the crews' actions (`foretells`) or uninformative (`says_nothing`).

    A word's strength is an unbiased estimate of the chi-squared divergence between its action
    distribution and the overall one. Either flag requires a margin beyond sampling noise.
    """
    noise = math.sqrt(2 * actions.select("action").distinct().count()) / col("cases")
    actions_per_order = (
        actions.select("action", "usual").distinct().agg(F.sum("usual")).scalar()
    )
    quadratic_term = expr(
        "sum(try_divide(both * (both - 1), usual * cases * (cases - 1)))"
    )
    word_stats = actions.groupBy("word", "cases").agg(
        (quadratic_term - 2 * F.sum("both") / col("cases")).alias("excess")
    )
    strength = col("strength")
    return word_stats.withColumn("strength", col("excess") + actions_per_order).select(
        "word",
        (strength > 1 + 2 * noise).alias("foretells"),
        (strength < 1 - noise).alias("says_nothing"),
    )


def _rank_words(
    occurrences: DataFrame, explained_info: DataFrame, word_flags: DataFrame
) -> DataFrame:
    """Return each `word` with its predictiveness flags and a `rank` sort key (lower is better)."""
    totals = occurrences.groupBy("text_id").agg(F.sum("information").alias("total"))
    typical_info = expm1(avg(log1p("total"))).alias("typical")
    words = (
        lookup(occurrences, totals, ["text_id"])
        .groupBy("word", "texts")
        .agg(typical_info)
    )
    flagged = (
        words.join(explained_info, "word")
        .join(word_flags, "word", "left")
        .fillna(False)
    )
    residual_info = F.round(col("typical") - col("explained"), 6)
    return flagged.withColumn("rank", struct(~col("foretells"), residual_info, "word"))


def _link_by_actions(
    keywords: DataFrame, actions: DataFrame, min_affinity: float
) -> DataFrame:
    """Link each predictive keyword to the top keywords of its over-represented actions.

    A link requires a cosine similarity of at least `min_affinity` between their action vectors.
    """
    overrepresented = actions.filter("both > 1 AND both >= 2 * usual * cases").join(
        keywords.filter("foretells").select("word"), "word"
    )
    residuals = overrepresented.selectExpr(
        "word", "cases", "action", "both", "both - usual * cases AS excess"
    )
    norms = residuals.groupBy("word").agg(expr("sqrt(sum(excess * excess)) AS length"))
    vectors = residuals.join(norms, "word").withColumn(
        "weight", expr("excess / length")
    )
    top_keywords = vectors.groupBy("action").agg(
        expr("max(struct(both, word)).word AS leader")
    )

    candidates = (
        lookup(vectors, top_keywords, ["action"]).select("word", "leader").distinct()
    )
    target_vectors = vectors.selectExpr(
        "word AS leader", "action", "weight AS their_weight"
    )
    products = lookup(
        candidates.join(vectors, "word"), target_vectors, ["leader", "action"], "inner"
    )
    similarities = products.groupBy("word", "leader").agg(
        expr("sum(weight * their_weight) AS cos")
    )
    return similarities.filter(col("cos") >= min_affinity).selectExpr(
        "word", "leader AS other"
    )


def _link_by_text_overlap(keywords: DataFrame, keyword_texts: DataFrame) -> DataFrame:
    """Link each keyword to a better-ranked one chosen for many of its texts, well above chance."""
    exploded = _explode_words(keyword_texts).withColumnRenamed("key", "other")
    pairs = (
        exploded.filter("word != other").groupBy("word", "other").agg(_count("both"))
    )
    word_stats = keywords.select("word", "texts", "foretells", "chosen_by")
    other_stats = keywords.selectExpr(
        "word AS other", "texts AS their_texts", "foretells AS theirs"
    )
    pair_stats = lookup(
        lookup(pairs, word_stats, ["word"], "inner"), other_stats, ["other"], "inner"
    )
    candidates = pair_stats.filter(
        f"""foretells = theirs AND both > 2 AND 5 * both >= greatest(texts, their_texts)
        AND both / texts >= 3 * their_texts / {max(keyword_texts.count(), 1)}"""
    )
    return first_per_key(candidates, ["word"], [desc("both"), "other"]).select(
        "word", "other"
    )


def _assign_topics(
    keywords: DataFrame, links: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Map each keyword to a `topic_id` (from 1, by descending topic size) and its `topic_terms`."""
    edges = links.select(xxhash64("word").alias("a"), xxhash64("other").alias("b"))
    vertices = keywords.withColumn("topic", xxhash64("word"))
    clustered = map_to_components(vertices, "topic", connected_components(edges))
    by_frequency = [desc("chosen_by"), "word"]
    with_phrases = clustered.join(phrases, "word")
    top_phrases = top_per_key(
        with_phrases, ["topic"], by_frequency, _PHRASES_PER_TOPIC_NAME, "n"
    )
    phrase_list = expr(
        "array_distinct(sort_array(collect_list(struct(n, wording))).wording)"
    )
    labels = top_phrases.groupBy("topic").agg(
        array_join(phrase_list, "; ").alias("topic_terms")
    )
    topic_sizes = (
        clustered.groupBy("topic")
        .agg(F.sum("chosen_by").alias("size"))
        .join(labels, "topic")
    )
    topics = with_global_row_number(topic_sizes, [desc("size"), "topic"], "topic_id")
    return lookup(clustered, topics, ["topic"]).select(
        "word", "topic_id", "topic_terms"
    )


def _drop_uninformative_keywords(keywords: DataFrame, min_foretold: float) -> DataFrame:
    """Drop uninformative keywords if predictive ones cover at least `min_foretold` of the texts."""
    predictive_share = F.sum(when(col("foretells"), col("chosen_by"))) / F.sum(
        "chosen_by"
    )
    notes_are_informative = (
        keywords.agg(predictive_share).first()[0] or 0
    ) >= min_foretold
    return keywords.filter("NOT says_nothing") if notes_are_informative else keywords


def description_topics(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    min_orders: int = 4,
    min_affinity: float = 0.7,
    min_foretold: float = 0.25,
) -> DataFrame:
    """Assign a problem topic to every order that has an uncategorised description.

    A word must occur in at least `min_orders` orders to enter the vocabulary. The number of topics
    is inferred from the data, and a higher `min_affinity` gives more, finer-grained topics.
    Execution notes are optional: without them, different phrasings of one problem remain separate
    topics. Orders whose descriptions have no vocabulary word, or only phrases that the notes show
    to be uninformative, are assigned topic 0. `confidence` is the fraction of the order's
    descriptions that map to its topic, and is 0 for topic 0.

    Notes that are largely unrelated to the descriptions would make every keyword look
    uninformative. They are therefore used to drop keywords only if at least a fraction
    `min_foretold` of the distinct descriptions have a predictive keyword. Set it to 0 to always
    apply this filter, or above 1 to disable it.
    """
    uncategorised = Tables(spark, sources)["order_notes"].filter(
        is_uncategorised(config)
    )
    proper_names = regexp_extract_all("description", lit(_PROPER_NAME), 0)
    deduplicated = uncategorised.select(
        "order_no", "description", "execution_note"
    ).distinct()
    with scratch_tables(spark) as save:
        raw_notes = save(deduplicated)
        multi_note_orders = raw_notes.groupBy("order_no").count().filter("count > 1")
        tokenised = flag_membership(
            raw_notes, multi_note_orders, ["order_no"], "several"
        ).select(
            "order_no",
            expr("several OR order_no IS NULL AS several"),
            plain_words(remove_hashtags("description")).alias("words"),
            transform(proper_names, lower).alias("names"),
            array_distinct(plain_words("execution_note")).alias("actions"),
        )
        notes = save(tokenised.withColumn("text_id", xxhash64("words")))
        texts = save(
            notes.groupBy("text_id", "words").agg(F.max("names").alias("names"))
        )
        vocabulary = save(_build_vocabulary(notes, texts, min_orders))
        text_words = _explode_words(texts).select("text_id", "word")
        occurrences = save(lookup(text_words, vocabulary, ["word"], "inner"))
        actions = save(_count_word_actions(notes, vocabulary, min_orders))
        ranked = save(
            _rank_words(
                occurrences,
                _explained_information(texts, vocabulary),
                _classify_predictive_words(actions),
            )
        )

        candidates = lookup(
            occurrences, ranked.select("word", "rank"), ["word"], "inner"
        )
        keyword_by_text = save(
            candidates.groupBy("text_id").agg(F.min("rank")["word"].alias("word"))
        )
        keyword_counts = keyword_by_text.groupBy("word").agg(_count("chosen_by"))
        keywords = _drop_uninformative_keywords(
            save(ranked.join(keyword_counts, "word")), min_foretold
        )
        links = _link_by_actions(keywords, actions, min_affinity)
        keyword_texts = save(
            texts.join(keyword_by_text, "text_id").selectExpr("words", "word AS key")
        )
        links = links.union(_link_by_text_overlap(keywords, keyword_texts))
        topics = save(
            _assign_topics(
                keywords, links, save(_representative_phrases(keyword_texts))
            )
        )

        order_keywords = lookup(
            notes.select("order_no", "text_id").distinct(), keyword_by_text, ["text_id"]
        )
        votes = lookup(order_keywords, topics, ["word"]).groupBy(
            "order_no", "topic_id", "topic_terms"
        )
        sort_key = struct("votes", -col("topic_id"), "topic_id", "topic_terms")
        top_topic = F.max(when(col("topic_id").isNotNull(), sort_key))
        order_topics = (
            votes.agg(_count("votes"))
            .groupBy("order_no")
            .agg(
                coalesce(
                    top_topic["topic_id"].cast("int"), lit(UNSPECIFIC_TOPIC)
                ).alias("topic_id"),
                coalesce(top_topic["topic_terms"], lit(UNSPECIFIC_NAME)).alias(
                    "topic_terms"
                ),
                coalesce(top_topic["votes"] / F.sum("votes"), lit(0.0)).alias(
                    "confidence"
                ),
            )
        )
        return save_pass(order_topics)
