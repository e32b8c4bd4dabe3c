"""Catalog search: one search as a plan, and every logged search at once.

A single search is a filter (name) and a semi join through the category
bridge (category).  Answering a whole log of searches cannot loop over it,
and pairing every term with every product would be a cross join, so
``pattern_matches`` finds (term, text) matches with an n-gram index join:
every match of a pattern contains its longest literal run, hence every
gram of that run; each term probes the index with its rarest gram (long terms
with a long one, as the texts that share a short one grow with the catalog),
and an exact ``ilike`` confirms each candidate.  Terms made only of wildcards match
by text length, which is an equi-join on length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.json_fields import as_string, field, parse_body
from storeline.functions.patterns import matches, matches_column
from storeline.session import materialize, saved
from storeline.sources.logs import distinct_requests
from storeline.sources.tables import Store

GRAM = 3
LONG_GRAM = 6


def _linked_names(store: Store) -> DataFrame:
    named = (store.product_categories.select("product_id", "category_id")
             .join(store.categories.select("category_id", "name"), "category_id"))
    return named.groupBy("product_id").agg(F.sort_array(F.collect_list("name")).alias("categories"))


def _matching_products(store: Store, name: str, category: str) -> DataFrame:
    products = store.products.select("product_id", "name", "price")
    if name:
        products = products.filter(matches(F.col("name"), F.lit(name)))
    if category:
        cats = store.categories.filter(matches(F.col("name"), F.lit(category))).select("category_id")
        linked = store.product_categories.select("product_id", "category_id").join(cats, "category_id", "left_semi")
        products = products.join(linked.select("product_id"), "product_id", "left_semi")
    return products


def search_products(store: Store, name: str = "", category: str = "") -> DataFrame:
    """Products matching the name and/or category pattern, each with all its category names."""
    found = _matching_products(store, name or "", category or "")
    return (found.join(_linked_names(store), "product_id", "left")
            .select("product_id", "name", "price",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))


def search_categories(store: Store, name: str = "", category: str = "") -> DataFrame:
    """Categories linked to the matching products (and matching the category pattern when set)."""
    found = _matching_products(store, name or "", category or "").select("product_id")
    linked = store.product_categories.select("product_id", "category_id").join(found, "product_id", "left_semi")
    cats = store.categories.select("category_id", "name")
    if category:
        cats = cats.filter(matches(F.col("name"), F.lit(category)))
    return cats.join(linked.select("category_id"), "category_id", "left_semi")


# ------------------------------------------------------------------ many terms

def _runs(text: F.Column, size: int) -> F.Column:
    """Every ``size``-character run of ``text``."""
    return F.transform(F.sequence(F.lit(0), F.length(text) - size),
                       lambda i: F.substring(text, i + 1, F.lit(size)))


def _text_runs(text: F.Column) -> F.Column:
    """Distinct runs of ``text`` by which a term may look for it."""
    return F.array_distinct(F.flatten(F.array(*[
        F.when(F.length(text) >= size, _runs(text, size)).otherwise(F.array().cast("array<string>"))
        for size in (*range(1, GRAM + 1), LONG_GRAM)])))


def pattern_matches(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """(term, key) for every text containing the term (ilike, % and _ live).

    ``terms`` has a string column ``term`` (non-empty, distinct); ``texts``
    has ``key`` and ``text``, and its further columns come with each match.
    """
    carried = ["key", *[c for c in texts.columns if c not in ("key", "text")]]
    low = terms.select("term", F.lower("term").alias("_low"))
    segments = F.filter(F.split(F.col("_low"), "[%_]", -1), lambda s: F.length(s) > 0)
    low = low.withColumn("_anchor", F.array_max(F.transform(
        segments, lambda s: F.struct(F.length(s).alias("n"), s.alias("s"))))["s"])

    anchored = low.filter(F.col("_anchor").isNotNull())
    probes = saved(anchored.select("term", F.explode(
        F.when(F.length("_anchor") < GRAM, F.array("_anchor"))
        .when(F.length("_anchor") < LONG_GRAM, _runs(F.col("_anchor"), GRAM))
        .otherwise(_runs(F.col("_anchor"), LONG_GRAM))).alias("gram")), "probes")
    # Only the grams that some term asks for are kept.
    grams = saved(texts.select("key", F.explode(_text_runs(F.lower("text"))).alias("gram"))
                  .join(probes.select("gram"), "gram", "left_semi"), "grams")
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    chosen = (probes.join(freq, "gram", "left")
              .groupBy("term").agg(F.min_by("gram", F.coalesce("_n", F.lit(0))).alias("gram")))
    # A text has many short grams: as a broadcast table they take far more memory than their files suggest.
    candidates = grams.hint("merge").join(chosen, "gram").select("term", "key")
    by_gram = (candidates.join(texts, "key")
               .filter(matches_column(F.col("text"), F.col("term")))
               .select("term", *carried))

    # Only wildcards: '%' matches any text, each '_' needs one more character.
    bare = (low.filter(F.col("_anchor").isNull())
            .select("term", F.length(F.regexp_replace("_low", "[^_]", "")).alias("_k")))
    lengths = texts.select(*carried, F.length(F.lower("text")).alias("_len"))
    longest = lengths.agg(F.coalesce(F.max("_len"), F.lit(0))).scalar()
    spread = bare.select("term", F.explode(F.sequence(F.col("_k"), F.greatest(longest, F.col("_k")))).alias("_len"))
    by_length = spread.join(lengths, "_len").select("term", *carried)
    return by_gram.unionByName(by_length)


def search_requests(store: Store) -> DataFrame:
    """Distinct search requests with their time, name and category (empty unless a string)."""
    reqs = distinct_requests(store.store_requests, ["search"])
    body = reqs.select("seq", "ts", "email", parse_body("body").alias("_v"))
    return body.select("seq", "ts", "email",
                       F.coalesce(as_string(field(F.col("_v"), "name")), F.lit("")).alias("name"),
                       F.coalesce(as_string(field(F.col("_v"), "category")), F.lit("")).alias("category"))


def _same_search(term: F.Column, wildcards: str) -> F.Column:
    """One spelling for terms that match the same texts: lower case, and ``wildcards`` plus one _ for each _ of a bare pattern."""
    low = F.lower(term)
    bare = (low != "") & (F.translate(low, "%_", "") == "")
    return F.when(bare, F.concat(F.lit(wildcards), F.translate(low, "%", ""))).otherwise(low)


def _categorized_products(store: Store) -> DataFrame:
    """Every product's id, name and distinct category ids."""
    links = (store.product_categories.select("product_id", "category_id")
             .join(store.categories.select("category_id"), "category_id", "left_semi"))
    linked = links.groupBy("product_id").agg(F.sort_array(F.collect_set("category_id")).alias("linked"))
    return store.products.join(linked, "product_id", "left").select(
        F.col("product_id").alias("key"), F.col("name").alias("text"),
        F.coalesce("linked", F.array().cast("array<bigint>")).alias("linked"))


def _shelved(found: DataFrame) -> DataFrame:
    """Per name and category, how many products found are in it, by the categories that come before it in the product's list.

    A product without categories is under null.
    """
    placed = found.select("_name", "linked", F.posexplode_outer("linked").alias("_at", "shelf"))
    earlier = F.coalesce(F.slice("linked", F.lit(1), F.col("_at")), F.array().cast("array<bigint>"))
    return placed.groupBy("_name", "shelf", earlier.alias("earlier")).agg(F.count(F.lit(1)).alias("n"))


def _totals(hits: DataFrame, first: F.Column, *search: str) -> DataFrame:
    """Products and categories of each search; a product counts in the first of its categories that the search wants."""
    per_shelf = hits.groupBy(*search, "shelf").agg(F.sum(F.when(first, F.col("n")).otherwise(F.lit(0))).alias("products"))
    return per_shelf.groupBy(*search).agg(F.sum("products").alias("products"), F.count("shelf").alias("categories"))


def batch_search(store: Store) -> DataFrame:
    """For every logged search: how many products and categories it returns.

    Products found by a name are summed by category first, so a search by name and category meets sums, not products.
    Category patterns that match the same categories are one pattern (``shelves``), and each distinct search is answered once.
    """
    reqs = materialize(search_requests(store).select(
        "seq", "email", "name", "category", _same_search(F.col("name"), "").alias("_name"), _same_search(F.col("category"), "%").alias("_category")))
    products = materialize(_categorized_products(store))
    categories = store.categories.select(F.col("category_id").alias("key"), F.col("name").alias("text"))

    patterns = reqs.filter("_category <> ''").select(F.col("_category").alias("term")).distinct()
    wanted = pattern_matches(patterns, categories).groupBy("term").agg(F.sort_array(F.collect_set("key")).alias("wanted"))
    wanted = saved(wanted.select(F.col("term").alias("_category"), "wanted", F.min("term").over(Window.partitionBy("wanted")).alias("shelves")), "wanted")
    sets = wanted.filter("_category = shelves").select("shelves", "wanted")

    terms = reqs.filter("_name <> ''").select(F.col("_name").alias("term")).distinct()
    found = (pattern_matches(terms, products).select(F.col("term").alias("_name"), "linked")
             .unionByName(products.select(F.lit("").alias("_name"), "linked")))
    shelved = saved(_shelved(found), "shelved")

    everywhere = _totals(shelved, F.size("earlier") == 0, "_name").withColumn("shelves", F.lit(""))
    pairs = reqs.select("_name", "_category").distinct().join(wanted, "_category").select("_name", "shelves").distinct()
    asked = pairs.join(sets.select("shelves", F.explode("wanted").alias("shelf")), "shelves")
    met = shelved.hint("merge").join(asked, ["_name", "shelf"]).join(sets, "shelves")
    first = (F.size("earlier") == 0) | ~F.exists("earlier", lambda shelf: F.array_contains("wanted", shelf))
    counts = _totals(met, first, "_name", "shelves").unionByName(everywhere)

    answers = (reqs.join(wanted.select("_category", "shelves"), "_category", "left")
               .withColumn("shelves", F.when(F.col("_category") == "", F.lit("")).otherwise(F.col("shelves")))
               .join(counts, ["_name", "shelves"], "left"))
    return answers.select("seq", "email", "name", "category",
                          *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("products", "categories")])


def top_search_terms(store: Store, k: int = 20) -> DataFrame:
    """The ``k`` most frequent trimmed, lower-cased product-name search terms."""
    reqs = distinct_requests(store.store_requests, ["search"])
    names = reqs.select(as_string(field(parse_body("body"), "name")).alias("_n"))
    terms = (names.select(F.lower(F.regexp_replace("_n", r"^\s+|\s+$", "")).alias("term"))
             .filter(F.col("term").isNotNull() & (F.col("term") != "")))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.desc("requests"), F.asc("term")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "requests")


def zero_result_searches(store: Store) -> DataFrame:
    """Logged searches that find no product, per (name, category): requests and distinct senders.

    All searches are answered by ``batch_search``, whose tables in memory do not grow with the catalog.
    """
    answered = batch_search(store).filter(F.col("products") == 0)
    return (answered.groupBy("name", "category")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(F.lower("email")).alias("senders")))
