"""Record linkage of personal holdings across companies and years.

The register has no person id, only *aliases*: a name with a birth year or serial number and a
residence. A surname change, a move abroad or a missing field creates a new alias, while two people
with the same name may differ only in residence. Linkage has four steps:

1. Blocking: each new or incomplete alias is looked up under several blocking keys to find its
   *origin*, the alias that it succeeds or that completes it. A key yields a candidate only if
   exactly one alias matches; ambiguous cases are left to more selective keys. This takes a single
   aggregation and avoids generating all pairs within a block.
2. The lookup is repeated for decoys: the same aliases with another alias's first name. Any decoy
   match is a false positive (the target-decoy approach of Elias and Gygi, Nature Methods 2007).
3. A decision tree is trained to separate decoy candidates from real ones. Their ratio in a leaf
   estimates that leaf's false discovery rate, so no labelled pairs are needed.
4. Each alias is linked to its most probable origin if the probability meets the threshold. Each
   connected component is one person.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    log10,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    to_json,
    trim,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from stakeline.functions.text import empty_as_null
from stakeline.operators.bloom import build_prefilter
from stakeline.operators.holdings import SERIAL_PREFIX
from stakeline.operators.joins import lookup_join, stack
from stakeline.operators.networks import find_connected_components
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.scratch import materialize

ALIAS_COLUMNS = [
    "first_name",
    "surname",
    "birth_year",
    "serial",
    "residence",
    "is_abroad",
]

# Columns that must match in addition to the first name. Completion keys match an incomplete alias
# to a complete one. Succession keys match a new alias to a predecessor that left the year before.
COMPLETION_BLOCKING_KEYS = (
    ("surname", "birth_year"),
    ("surname", "residence"),
    ("surname", "company_id"),
)
SUCCESSION_BLOCKING_KEYS = (
    ("turn_of_year", "birth_year", "surname"),
    ("turn_of_year", "birth_year", "residence"),
    ("turn_of_year", "company_id"),
    ("turn_of_year", "company_id", "surname"),
    ("turn_of_year", "company_id", "birth_year"),
    ("turn_of_year", "company_id", "shares"),
)

FEATURES = [
    "surname_match",
    "birth_year_match",
    "residence_match",
    "holding_match",
    "emigrated",
    "succeeds",
    "company_size",
    "name_frequency",
]

DECOYS_PER_ALIAS = 2
ALIASES_PER_SAMPLE_BUCKET = 1000
MIN_LEAF_PAIRS = 10


@dataclass(frozen=True)
class LinkageResult:
    """Personal holdings with a ``person_id``, and the model that scored the links."""

    holdings: DataFrame
    model: PipelineModel | None


def link_persons(
    holdings_df: DataFrame,
    min_probability: float = 0.8,
    settings: Settings = DEFAULT_SETTINGS,
) -> LinkageResult:
    """Assign a ``person_id`` to each personal holding, given cleaned holdings with ``postal_place``.

    A holding without a birth year counts as personal if it is linked to one that has one, and
    inherits that ``birth_year``. ``link_probability`` scores the link from its alias to its origin.
    """
    aliased_df = materialize(_with_aliases(holdings_df, settings), "aliased_holdings")
    tenures_df = materialize(_build_tenures(aliased_df), "tenures")
    aliases_df = materialize(_aggregate_aliases(tenures_df), "aliases")
    candidates_df = materialize(
        _generate_candidate_pairs(tenures_df, aliases_df), "candidates"
    )
    pairs_df = materialize(_describe(candidates_df, aliases_df), "alias_pairs")

    if pairs_df.isEmpty():
        model = None
        scored_df = pairs_df.withColumn("link_probability", lit(0.0))
    else:
        model = fit_link_model(pairs_df)
        scored_df = score_pairs(model, pairs_df.filter(~col("is_decoy")))
    links_df = _select_best_origins(
        scored_df.filter(col("link_probability") >= min_probability)
    )
    persons_df = materialize(
        _resolve_persons(aliases_df, materialize(links_df, "alias_links")), "persons"
    )
    return LinkageResult(
        _with_person_ids(aliased_df, persons_df, holdings_df.columns), model
    )


def fit_link_model(pairs_df: DataFrame) -> PipelineModel:
    """Fit a tree that predicts the fraction of decoys, using pair counts per feature combination."""
    pattern_counts_df = pairs_df.groupBy(
        *FEATURES, col("is_decoy").cast("double").alias("label")
    ).count()
    tree = DecisionTreeRegressor(
        weightCol="count",
        maxDepth=6,
        minWeightFractionPerNode=min(MIN_LEAF_PAIRS / pairs_df.count(), 0.25),
        seed=0,
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, tree]).fit(
        materialize(pattern_counts_df, "pair_patterns")
    )


def score_pairs(model: PipelineModel, pairs_df: DataFrame) -> DataFrame:
    """Add ``link_probability``: one minus the estimated false discovery rate of similar pairs."""
    decoy_to_target_ratio = try_divide("prediction", 1 - col("prediction"))
    probability = F.round(
        greatest(1 - decoy_to_target_ratio / DECOYS_PER_ALIAS, lit(0.0)), 6
    )
    return model.transform(pairs_df).select(
        *pairs_df.columns, probability.alias("link_probability")
    )


def _with_aliases(holdings_df: DataFrame, settings: Settings) -> DataFrame:
    def normalize_text(column: str) -> Column:
        return empty_as_null(upper(trim(regexp_replace(column, r"(?U)\s+", " "))))

    holder_id = col("holder_id")
    country = col("country")
    has_birth_year = length(holder_id) == settings.birth_year_length
    is_abroad = (~country.isin(*settings.home_countries)).eqNullSafe(True)
    alias_exprs = {
        "first_name": get("words", 0),
        "surname": get("words", 1),
        "birth_year": when(has_birth_year, holder_id),
        "serial": when(~has_birth_year, holder_id),
        "residence": coalesce(normalize_text("postal_place"), when(is_abroad, country)),
        "is_abroad": is_abroad,
    }
    return (
        holdings_df.filter(
            ~length(holder_id).eqNullSafe(settings.organisation_id_length)
        )
        .withColumn("words", split(normalize_text("holder_name"), " ", 2))
        .withColumns(alias_exprs)
        .select(*holdings_df.columns, *ALIAS_COLUMNS, _alias_id())
    )


def _alias_id() -> Column:
    # Scope incomplete aliases without a serial to one company, as they may be different people.
    scope = when(~_is_complete() & isnull("serial"), col("company_id")).alias("scope")
    digest = sha2(to_json(struct(*ALIAS_COLUMNS, scope)), 256)
    return substring(digest, 1, 24).alias("alias_id")


def _is_complete() -> Column:
    return isnotnull("first_name") & isnotnull("birth_year") & isnotnull("residence")


def _build_tenures(aliased_df: DataFrame) -> DataFrame:
    """Return the first and last year per alias and company, with the largest holding in each."""
    year = col("income_year")
    shares = col("shares")
    tenures_df = aliased_df.groupBy("company_id", *ALIAS_COLUMNS).agg(
        F.min(year).alias("came"),
        F.max(year).alias("left"),
        F.max(struct(-year, shares)).getField("shares").alias("first_shares"),
        F.max(struct(year, shares)).getField("shares").alias("last_shares"),
    )
    # Hashes compress poorly, so recompute the alias id after the shuffle.
    return tenures_df.select(_alias_id(), "*")


def _aggregate_aliases(tenures_df: DataFrame) -> DataFrame:
    return tenures_df.groupBy("alias_id", *ALIAS_COLUMNS).agg(
        F.min("came").alias("first_year"), F.max("left").alias("last_year")
    )


def _generate_candidate_pairs(
    tenures_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Return the candidate origins of each alias and its decoys, with their best holding match."""
    alias_stats = aliases_df.agg(
        count("*"), F.min("first_year"), F.max("last_year")
    ).first()
    alias_count, first_year, last_year = alias_stats

    origin_keys_df = _explode_blocking_keys(
        tenures_df.withColumns(
            {"turn_of_year": col("left") + 1, "shares": col("last_shares")}
        ),
        completes=_is_complete(),
        hands_over=(col("left") < last_year)
        & coalesce("birth_year", "serial").isNotNull(),
    )

    is_new = col("first_year") > first_year
    needs_origin = is_new | ~_is_complete()
    probe_aliases_df = _with_decoys(aliases_df, alias_count).filter(needs_origin)
    probe_tenures_df = tenures_df.filter(
        build_prefilter(aliases_df.filter(needs_origin).select("alias_id"), tenures_df)
    ).select(
        "alias_id",
        "company_id",
        col("came").alias("turn_of_year"),
        col("first_shares").alias("shares"),
    )
    probe_keys_df = _explode_blocking_keys(
        materialize(
            lookup_join(probe_tenures_df, probe_aliases_df, "alias_id", "inner"),
            "seeking_tenures",
        ),
        completes=~_is_complete(),
        hands_over=is_new & (col("turn_of_year") == col("first_year")),
    )

    unique_origins_df = materialize(
        _find_unambiguous_origins(origin_keys_df, probe_keys_df), "only_offers"
    )
    probe_keys_df = probe_keys_df.filter(
        build_prefilter(unique_origins_df.select("clue"), probe_keys_df)
    )
    company_sizes_df = tenures_df.groupBy("company_id").agg(
        _log10_count().alias("company_size")
    )
    matches_df = lookup_join(
        lookup_join(probe_keys_df, unique_origins_df, "clue", "inner"),
        company_sizes_df,
        "company_id",
    )
    return matches_df.groupBy("alias_id", "draw", "origin_id").agg(
        F.max("holding_match").alias("holding_match"),
        F.min(when(col("holding_match") > 0, col("company_size"))).alias(
            "company_size"
        ),
    )


def _find_unambiguous_origins(
    origin_keys_df: DataFrame, probe_keys_df: DataFrame
) -> DataFrame:
    """Map each probed blocking key (``clue``) that matches exactly one alias to its ``origin_id``."""
    origin = col("origin")
    return (
        stack(
            origin_keys_df.select("clue", unhex("alias_id").alias("origin")),
            probe_keys_df.select("clue"),
        )
        .groupBy("clue")
        .agg(F.min(origin), F.max(origin), F.max(origin.isNull()))
        .toDF("clue", "origin", "rival", "is_sought")
        .filter(col("is_sought") & (origin == col("rival")))
        .select("clue", lower(F.hex(origin)).alias("origin_id"))
    )


def _with_decoys(aliases_df: DataFrame, alias_count: int) -> DataFrame:
    """Return each named alias as ``draw`` 0, plus decoys with first names from other aliases.

    Sampling from the aliases themselves preserves the first-name distribution among the decoys.
    """
    bucket = pmod(
        xxhash64("alias_id"), lit(alias_count // ALIASES_PER_SAMPLE_BUCKET + 1)
    )
    sampling_window = Window.partitionBy(bucket).orderBy("alias_id")
    decoy_names = [
        lead("first_name", offset).over(sampling_window)
        for offset in range(1, DECOYS_PER_ALIAS + 1)
    ]
    return (
        aliases_df.filter(isnotnull("first_name"))
        .withColumn("names", array("first_name", *decoy_names))
        .select(*aliases_df.columns, posexplode("names").alias("draw", "drawn"))
        .filter((col("draw") == 0) | (col("drawn") != col("first_name")))
        .withColumn("first_name", col("drawn"))
        .drop("drawn")
    )


def _explode_blocking_keys(
    tenures_df: DataFrame, completes: Column, hands_over: Column
) -> DataFrame:
    """Return one row per tenure and applicable blocking key, skipping keys with a null column."""
    key_structs = []
    for condition, blocking_keys in (
        (completes, COMPLETION_BLOCKING_KEYS),
        (hands_over, SUCCESSION_BLOCKING_KEYS),
    ):
        for blocking_key in blocking_keys:
            key_columns = ["first_name", *blocking_key]
            is_usable = condition & concat(*key_columns).isNotNull()
            key_hash = when(is_usable, xxhash64(lit(len(key_structs)), *key_columns))
            match_strength = ("company_id" in blocking_key) + ("shares" in blocking_key)
            key_structs.append(
                struct(
                    key_hash.alias("clue"), lit(match_strength).alias("holding_match")
                )
            )
    return tenures_df.select("*", inline(array(*key_structs))).filter(isnotnull("clue"))


def _describe(candidates_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Compute pair features, dropping pairs with conflicting birth years or concurrent residences."""
    alias_ids_df = candidates_df.select(
        explode(array("alias_id", "origin_id")).alias("alias_id")
    )
    paired_aliases_df = aliases_df.filter(build_prefilter(alias_ids_df, aliases_df))
    origins_df = paired_aliases_df.select(
        col("alias_id").alias("origin_id"), struct("*").alias("origin")
    )
    name_frequencies_df = aliases_df.groupBy("first_name").agg(
        _log10_count().alias("name_frequency")
    )
    origin = col("origin")
    pairs_df = lookup_join(
        lookup_join(candidates_df, paired_aliases_df, "alias_id"),
        origins_df,
        "origin_id",
    )
    pairs_df = lookup_join(
        pairs_df.withColumn("first_name", origin.first_name),
        name_frequencies_df,
        "first_name",
    )

    def compare_field(name: str) -> Column:
        is_equal = col(name) == origin[name]
        return when(is_equal, 1.0).when(~is_equal, -1.0).otherwise(0.0)

    surnames_overlap = arrays_overlap(
        split("surname", "[ -]"), split(origin.surname, "[ -]")
    )
    years_overlap = (col("first_year") <= origin.last_year) & (
        origin.first_year <= col("last_year")
    )
    has_conflict = (compare_field("birth_year") < 0) | (
        years_overlap & (compare_field("residence") < 0)
    )
    return pairs_df.filter(~has_conflict).select(
        "alias_id",
        "origin_id",
        (col("draw") > 0).alias("is_decoy"),
        _is_complete().alias("is_complete"),
        greatest(compare_field("surname"), when(surnames_overlap, 0.5)).alias(
            "surname_match"
        ),
        compare_field("birth_year").alias("birth_year_match"),
        compare_field("residence").alias("residence_match"),
        "holding_match",
        (col("is_abroad") & ~origin.is_abroad).alias("emigrated"),
        (col("first_year") == origin.last_year + 1).alias("succeeds"),
        coalesce("company_size", lit(99)).alias("company_size"),
        "name_frequency",
    )


def _log10_count() -> Column:
    return floor(log10(count("*")))


def _select_best_origins(scored_df: DataFrame) -> DataFrame:
    """Keep the best origin per alias and one complete successor per origin, as two would be different people."""
    agreement_score = sum(col(name) for name in FEATURES if name.endswith("_match"))
    link = struct(
        "link_probability", agreement_score.alias("agreement"), "origin_id", "alias_id"
    )
    incomplete_alias_id = when(~col("is_complete"), col("alias_id"))
    return (
        scored_df.groupBy("alias_id", "is_complete")
        .agg(F.max(link).alias("link"))
        .groupBy("link.origin_id", incomplete_alias_id)
        .agg(F.max("link").alias("link"))
        .select("link.alias_id", "link.origin_id", "link.link_probability")
    )


def _resolve_persons(aliases_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Map each linked alias to a person id and birth year. A shared serial is a deterministic link."""
    serial_edges_df = aliases_df.select(
        "alias_id", concat(lit(SERIAL_PREFIX), "serial")
    ).dropna()
    edges_df = stack(
        *[
            df.toDF("node", "other")
            for df in (links_df.drop("link_probability"), serial_edges_df)
        ]
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "alias_id"
    )
    linked_ids_df = edges_df.select(explode(array("node", "other")).alias("alias_id"))
    members_df = components_df.join(
        aliases_df.filter(build_prefilter(linked_ids_df, aliases_df)), "alias_id"
    )
    persons_df = members_df.groupBy("component").agg(
        F.min("alias_id").alias("person_id"), F.min("birth_year").alias("born")
    )
    return (
        lookup_join(members_df, persons_df, "component")
        .join(links_df, "alias_id", "left")
        .select("alias_id", "person_id", "born", "link_probability")
    )


def _with_person_ids(
    aliased_df: DataFrame, persons_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Add ``person_id`` and keep holdings with a birth year. Most aliases are unlinked and skip the join."""
    is_linked = build_prefilter(persons_df.select("alias_id"), persons_df)
    return (
        stack(
            lookup_join(aliased_df.filter(is_linked), persons_df, "alias_id"),
            aliased_df.filter(~is_linked),
        )
        .select(
            *columns,
            coalesce("person_id", "alias_id").alias("person_id"),
            coalesce("birth_year", "born").alias("birth_year"),
            "link_probability",
        )
        .filter(isnotnull("birth_year"))
    )
