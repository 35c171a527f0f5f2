"""Classify payments into spending categories.

The cascade, first match wins:

* tier 0: an exact (department, expense_type) mapping, case and spaces
  significant, joined from the mapping table (broadcast after a size check);
* tier 1: the category with the smallest priority that has any keyword inside
  the description, ignoring case, with no word boundaries ("it" matches
  "Audit");
* tier 2: the same test on the expense type;
* tier 3: 'Uncategorised'.

Keyword rules are a small, fixed-size table. They are read once on the driver
and turned into one ``CASE`` expression of substring tests over the lower-cased
text, so every row is classified inside generated code with no join and no
shuffle of the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


UNCATEGORISED = "Uncategorised"

# The eight spending categories, in the order keyword rules try them.
CATEGORIES = (
    "IT",
    "Consultancy",
    "Construction",
    "Operations",
    "Legal",
    "HR/Staffing",
    "Grants",
    "Administrative",
)

@dataclass(frozen=True)
class KeywordRules:
    """Keyword rules in the order they are tried.

    ``groups`` is a tuple of (category, keywords) with keywords lower-cased,
    de-duplicated and non-empty, ordered by priority then category.
    """

    groups: tuple

    @classmethod
    def from_table(cls, keyword_rules: DataFrame) -> "KeywordRules":
        # The rule table is read as it is (no shuffle) and de-duplicated here.
        rows = (
            keyword_rules.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
            .select("priority", "category", F.lower("keyword").alias("keyword"))
            .collect()
        )
        order: dict = {}
        for r in rows:
            key = (r["priority"], r["category"])
            order.setdefault(key, set()).add(r["keyword"])
        groups = tuple(
            (category, tuple(sorted(words)))
            for (_, category), words in sorted(order.items(), key=lambda kv: (kv[0][0], kv[0][1]))
        )
        return cls(groups=groups)

    def categories(self) -> list[str]:
        seen = []
        for category, _ in self.groups:
            if category not in seen:
                seen.append(category)
        return seen


def literal_pattern(words) -> str:
    """A Java regex matching any of ``words`` literally.

    Every character that is not a letter or digit is escaped, which Java reads
    as that character itself.
    """
    return "|".join("".join(ch if ch.isalnum() else "\\" + ch for ch in w) for w in words)


def _contains_any(lowered: Column, words) -> Column:
    """True when the lower-cased text contains any of ``words`` (already lower case)."""
    return lowered.rlike(literal_pattern(words)) if words else F.lit(False)


def keyword_category(text: Column, rules: KeywordRules, lowered: Column | None = None) -> Column:
    """The first category (by priority) with a keyword inside ``text``; null if none.

    Case is ignored by lower-casing both sides (Unicode-aware); keywords are
    literal text. Null or empty text matches nothing. Pass ``lowered`` (a
    column already holding ``lower(text)``) so the lower-casing runs once per
    row however many keywords are tested.
    """
    lowered = F.lower(text) if lowered is None else lowered
    expr = None
    for category, words in rules.groups:
        cond = _contains_any(lowered, words)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(None).cast("string")
    return F.when((text.isNull()) | (text == ""), F.lit(None).cast("string")).otherwise(expr)


def _any_keyword(text: Column, lowered: Column, rules: KeywordRules) -> Column:
    """True when ``text`` contains any keyword of any category: one regex, for filters."""
    words = sorted({w for _, ws in rules.groups for w in ws})
    if not words:
        return F.lit(False)
    return text.isNotNull() & (text != "") & lowered.rlike(literal_pattern(words))


def matched_keyword(text: Column, category: Column, rules: KeywordRules) -> Column:
    """The alphabetically first keyword of ``category`` that occurs in ``text``, or null.

    Keywords are lower-cased; when a category has keywords at several
    priorities, those of its first priority are tried first.
    """
    by_category: dict = {}
    for cat, words in rules.groups:
        known = by_category.setdefault(cat, [])
        known.extend(w for w in words if w not in known)
    if not by_category:
        return F.lit(None).cast("string")
    lookup = F.create_map(*[x for cat, words in by_category.items()
                            for x in (F.lit(cat), F.array(*[F.lit(w) for w in words]))])
    lowered = F.lower(text)
    hits = F.filter(lookup[category], lambda k: F.instr(lowered, k) > 0)
    return F.get(hits, 0)


def exact_rules(expense_type_rules: DataFrame) -> DataFrame:
    """The exact mapping with one row per (department, expense_type).

    Repeated keys are copies of one rule; the smallest category is kept so the
    choice never depends on row order.
    """
    return (
        expense_type_rules.groupBy("department", "expense_type")
        .agg(F.min("category").alias("category"))
    )


def with_exact_category(ledger: DataFrame, expense_type_rules: DataFrame,
                        name: str = "exact_category") -> DataFrame:
    """Left-join the exact mapping; rows without a match get null in ``name``."""
    return ledger.join(exact_rules(expense_type_rules).withColumnRenamed("category", name), ["department", "expense_type"], "left")


def classify(ledger: DataFrame, keyword_rules: DataFrame,
             expense_type_rules: DataFrame | None = None) -> DataFrame:
    """Add ``category`` and ``tier`` (0-3) to every ledger row.

    Pass ``expense_type_rules=None`` to switch off the exact-mapping tier.
    Any existing ``category`` column is replaced. Row count is unchanged.
    """
    rules = KeywordRules.from_table(keyword_rules)
    df = ledger.drop("category", "tier")
    cols = df.columns
    if expense_type_rules is not None:
        df = with_exact_category(df, expense_type_rules, "_t0")
        t0 = F.col("_t0")
    else:
        t0 = F.lit(None).cast("string")
    df = df.withColumn("_ld", F.lower("description")).withColumn("_le", F.lower("expense_type"))
    t1 = keyword_category(F.col("description"), rules, F.col("_ld"))
    t2 = keyword_category(F.col("expense_type"), rules, F.col("_le"))
    df = df.withColumn("_t1", F.when(t0.isNull(), t1))
    df = df.withColumn("_t2", F.when(t0.isNull() & F.col("_t1").isNull(), t2))
    category = F.coalesce(t0, F.col("_t1"), F.col("_t2"), F.lit(UNCATEGORISED))
    tier = (F.when(t0.isNotNull(), F.lit(0))
            .when(F.col("_t1").isNotNull(), F.lit(1))
            .when(F.col("_t2").isNotNull(), F.lit(2))
            .otherwise(F.lit(3)))
    return df.select(*cols, category.alias("category"), tier.cast("int").alias("tier"))


def exact_lookup_tier(ledger: DataFrame, expense_type_rules: DataFrame) -> DataFrame:
    """Ledger rows whose (department, expense_type) has an exact mapping."""
    return ledger.join(exact_rules(expense_type_rules), ["department", "expense_type"], "inner").select(
        "file_id", "line_no", "department", "expense_type", "category")


def description_keyword_tier(ledger: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Rows whose description contains a keyword: first category and a matching keyword."""
    rules = KeywordRules.from_table(keyword_rules)
    found = (
        ledger.select("file_id", "line_no", "description", F.lower("description").alias("_ld"))
        .where(_any_keyword(F.col("description"), F.col("_ld"), rules))
        .select("file_id", "line_no", "description",
                keyword_category(F.col("description"), rules, F.col("_ld")).alias("category"))
    )
    return found.select(
        "file_id", "line_no", "category",
        matched_keyword(F.col("description"), F.col("category"), rules).alias("matched_keyword"))


def expense_type_keyword_tier(ledger: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Rows whose expense type contains a keyword, with the first category."""
    rules = KeywordRules.from_table(keyword_rules)
    return (
        ledger.select("file_id", "line_no", "expense_type", F.lower("expense_type").alias("_le"))
        .where(_any_keyword(F.col("expense_type"), F.col("_le"), rules))
        .select("file_id", "line_no",
                keyword_category(F.col("expense_type"), rules, F.col("_le")).alias("category"))
    )


def shadowed_keywords(keyword_rules: DataFrame) -> DataFrame:
    """Keywords that can never select their own category.

    A keyword is shadowed when a keyword of a category with a smaller priority
    occurs inside it. winning_category is what a text equal to the keyword
    gets under the keyword tiers. Each distinct keyword is run through the
    same expression that classifies payments.
    """
    rules = KeywordRules.from_table(keyword_rules)
    kw = (
        keyword_rules.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        .groupBy("category", F.lower("keyword").alias("keyword"))
        .agg(F.min("priority").alias("own_priority"))
    )
    first_priority = {}
    for r in keyword_rules.groupBy("category").agg(F.min("priority").alias("p")).collect():
        first_priority[r["category"]] = r["p"]
    pmap = F.create_map(*[x for c, p in first_priority.items() for x in (F.lit(c), F.lit(p))])
    won = kw.withColumn("winning_category", keyword_category(F.col("keyword"), rules))
    return won.where(
        (F.col("winning_category") != F.col("category"))
        & (pmap[F.col("winning_category")] < F.col("own_priority"))
    ).select("category", "keyword", "winning_category")


SUPPLIER_HISTORY_SHARE = 0.6


def supplier_based_classification(ledger: DataFrame, keyword_rules: DataFrame,
                                  min_share: float = SUPPLIER_HISTORY_SHARE) -> DataFrame:
    """Categories from the supplier for payments whose texts match no keyword.

    Two signals, in order: a keyword inside the supplier's name
    ('supplier_name'), else the category that the supplier's other payments in
    the same department get from their texts, when it holds at least
    ``min_share`` of them ('supplier_history'). Payments neither settles stay
    out of the result. The history is one aggregate per (department,
    supplier, category), so a dominant supplier costs one row per category.
    """
    rules = KeywordRules.from_table(keyword_rules)
    base = (
        ledger.withColumn("_ld", F.lower("description")).withColumn("_le", F.lower("expense_type"))
        .withColumn("_lsup", F.lower("supplier"))
    )
    text_cat = F.coalesce(keyword_category(F.col("description"), rules, F.col("_ld")),
                          keyword_category(F.col("expense_type"), rules, F.col("_le")))
    name_cat = keyword_category(F.col("supplier"), rules, F.col("_lsup"))
    # Filters test "any keyword at all" with one pattern, so the per-category
    # CASE expressions stay in projections and the generated code stays small.
    has_text = (_any_keyword(F.col("description"), F.col("_ld"), rules)
                | _any_keyword(F.col("expense_type"), F.col("_le"), rules))
    has_name = _any_keyword(F.col("supplier"), F.col("_lsup"), rules)
    scored = base.select("file_id", "line_no", "department", "supplier",
                         has_text.alias("_has_text"), has_name.alias("_has_name"),
                         text_cat.alias("text_category"), name_cat.alias("name_category"))
    history = (
        scored.where(F.col("_has_text"))
        .groupBy("department", "supplier", "text_category").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("department", "supplier")
        .agg(F.max_by("text_category", F.struct("_n", F.col("text_category"))).alias("history_category"),
             (F.max("_n") / F.sum("_n")).alias("history_share"))
        .where(F.col("history_share") >= min_share)
    )
    silent = scored.where(~F.col("_has_text"))
    joined = silent.join(history, ["department", "supplier"], "left")
    category = F.coalesce(F.col("name_category"), F.col("history_category"))
    method = (F.when(F.col("name_category").isNotNull(), F.lit("supplier_name"))
              .when(F.col("history_category").isNotNull(), F.lit("supplier_history")))
    return joined.where(F.col("_has_name") | F.col("history_category").isNotNull()).select(
        "file_id", "line_no", "department", "supplier", category.alias("category"),
        method.alias("method"),
        F.when(F.col("name_category").isNull(), F.col("history_share")).alias("history_share"),
    )
