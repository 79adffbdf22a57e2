"""Match county names that disappeared between two elections to the names that replaced them.

Matching runs in three stages, each on the names still unmatched: identical normalized names, one
typo or added words, and two typos with or without added words. To avoid a cross join, each name
generates *variants* (the name after a small deletion) that serve as blocking keys in an equi-join.
County codes are not used. Total votes only help rank competing candidates and never exclude a pair.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_union,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    log,
    lower,
    overlay,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.nulls import all_not_null
from shareshift.operators.history import COUNTY_KEY
from shareshift.operators.reconcile import filter_comparison_years
from shareshift.scratch import materialize, replace_materialized

# Jurisdiction type words, which appear inconsistently across data releases.
DESIGNATORS = ("county", "co", "parish", "borough", "municipality")

# Differences in these tokens are not typos: Ward 12 is not Ward 13, and North Pine is not South Pine.
DISTINGUISHING_TOKEN_PATTERN = r"\d+|north|south|east|west"

# Cost of each variant type. A pair's cost is the sum of both sides plus a size difference penalty.
SAME_FORM = 0.0
NO_DESIGNATOR = 0.25
NO_LETTER = 1.0
FEWER_WORDS = 1.5
MAX_SIZE_COST = 0.7

# Limits for the last stage: maximum edit distance, and minimum unchanged characters per edit.
MAX_EDITS, LETTERS_PER_EDIT = 2, 3
# Names within two edits have prefixes within two deletions of each other, so prefixes work as join keys.
MAX_KEY_LENGTH = 24

ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
)
UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED)

NAME_COLUMNS = (*COUNTY_KEY, "is_old", "log_size")


def match_renamed_counties(
    returns: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return each name that occurs only in the base year, with its ``matched_name`` or null.

    A name whose best candidate goes to a closer match is retried in the next iteration, so matches
    are one-to-one and the candidate list is never truncated.
    """
    names = materialize(find_single_year_names(returns, comparison))
    matches = []
    for generate_pairs in (respelled_pairs, candidate_pairs, misspelled_pairs):
        while not (
            pairs := materialize(_select_best_matches(generate_pairs(names)))
        ).isEmpty():
            matches.append(pairs)
            matched_names = pairs.select(
                "state",
                explode(array("county_name", "matched_name")).alias("county_name"),
            )
            names = replace_materialized(
                names,
                names.join(matched_names.hint("merge"), list(COUNTY_KEY), "left_anti"),
            )
    unmatched = names.filter("is_old").select(
        *COUNTY_KEY, lit(None).cast("string").alias("matched_name")
    )
    return reduce(DataFrame.union, matches, unmatched)


def find_single_year_names(
    returns: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return names that occur in a state in only one of the two years, with size and normalized forms.

    ``form`` keeps only the name's letters and digits; ``core`` also drops the designators.
    """
    normalized_name = translate(lower("county_name"), ACCENTED, UNACCENTED)
    return (
        filter_comparison_years(returns, comparison)
        .filter(all_not_null(*COUNTY_KEY))
        .groupBy(*COUNTY_KEY)
        .agg(
            F.min("year").alias("first"),
            F.max("year").alias("last"),
            log(F.max("totalvotes")).alias("log_size"),
        )
        .filter(col("first") == col("last"))
        .withColumn("is_old", col("first") == comparison.base_year)
        .withColumn(
            "words", regexp_extract_all(normalized_name, lit(r"[\p{L}\p{N}]+"), 0)
        )
        .withColumn(
            "core_words", F.filter("words", lambda word: ~word.isin(*DESIGNATORS))
        )
        .withColumns(
            {"form": array_join("words", ""), "core": array_join("core_words", "")}
        )
        .select(*NAME_COLUMNS, "form", "core", "core_words")
    )


def respelled_pairs(names: DataFrame) -> DataFrame:
    """Pair old and new names with the same ``form`` that are adjacent or equally ranked by size.

    The number of pairs is linear, not quadratic, in the spellings of a form. Equal ranks always
    produce a pair, so iteration continues until the form remains on only one side.
    """
    size_order = [desc("log_size"), "county_name"]
    overall_rank = row_number().over(
        Window.partitionBy("form", "state").orderBy(*size_order)
    )
    side_rank = row_number().over(
        Window.partitionBy("form", "state", "is_old").orderBy(*size_order)
    )
    ranked = names.filter(col("form") != "").withColumns(
        {"place": overall_rank, "rank": side_rank, "cost": lit(SAME_FORM)}
    )
    keyed = ranked.withColumn("seat", expr("explode(array(place, place + 1, -rank))"))
    return _join_candidate_pairs(*_split_old_and_new(keyed), ["form", "seat"])


def candidate_pairs(names: DataFrame) -> DataFrame:
    """Pair names that differ by designators and one typo, or by added words.

    Deleting one character on either side covers deletions, insertions, substitutions and adjacent
    transpositions. Variants are hashed so that shuffle size does not depend on their length.
    """

    def build_variant(text: Column, cost: float | Column, *scope: Column) -> Column:
        return struct(
            when(text != "", xxhash64(text, *scope)).alias("variant"),
            lit(cost).alias("cost"),
        )

    variants = concat(
        array(
            build_variant(col("form"), SAME_FORM),
            build_variant(col("core"), NO_DESIGNATOR),
        ),
        transform(
            _deletion_variants(col("core")), lambda text: build_variant(text, NO_LETTER)
        ),
        transform(
            _name_variants(),
            lambda variant: build_variant(
                variant["text"], variant["cost"], variant["whole_side"]
            ),
        ),
    )
    return _join_candidate_pairs(
        *_split_old_and_new(names.select(*NAME_COLUMNS, inline(variants))), ["variant"]
    )


def misspelled_pairs(names: DataFrame) -> DataFrame:
    """Pair names within two edits of each other, optionally after dropping words from one of them.

    Each name variant has hundreds of deletion variants, so each of those is shuffled as just two
    hashes. Edit distance is then computed on the full text, once per candidate pair.
    """
    prefix = left("text", lit(MAX_KEY_LENGTH))
    within_one_deletion = array_append(_deletion_variants(prefix), prefix)
    within_two_deletions = array_append(
        flatten(transform(within_one_deletion, _deletion_variants)), prefix
    )
    old, new = _split_old_and_new(
        names.select(*NAME_COLUMNS, inline(_name_variants()))
        .withColumn(
            "marks", regexp_extract_all("text", lit(DISTINGUISHING_TOKEN_PATTERN), 0)
        )
        .withColumn("wording", xxhash64("text", "state", "whole_side"))
    )

    def build_blocking_keys(name_variants: DataFrame, id_column: str) -> DataFrame:
        exploded = name_variants.withColumn(
            "rest", explode(array_distinct(within_two_deletions))
        ).filter(col("rest") != "")
        return exploded.select(
            xxhash64("rest", "state", "marks", "whole_side"), "wording"
        ).toDF("variant", id_column)

    id_pairs = (
        build_blocking_keys(old, "own")
        .join(build_blocking_keys(new, "wording").hint("merge"), "variant")
        .drop("variant")
        .distinct()
    )
    old_candidates = old.withColumnRenamed("wording", "own").join(
        id_pairs.hint("merge"), "own"
    )
    edits = levenshtein("old.text", "new.text", MAX_EDITS)
    unchanged_chars = greatest(length("old.text"), length("new.text")) - edits
    is_match = (edits >= 0) & (unchanged_chars >= edits * LETTERS_PER_EDIT)
    return _join_candidate_pairs(
        old_candidates,
        new,
        ["wording", "marks", "whole_side"],
        when(is_match, edits * NO_LETTER),
    ).dropna()


def _deletion_variants(text: Column) -> Column:
    """Return the distinct strings formed by deleting one non-digit character."""
    positions = sequence(lit(1), greatest(length(text), lit(1)))
    non_digit_positions = F.filter(
        positions, lambda pos: ~text.substr(pos, lit(1)).between("0", "9")
    )
    return array_distinct(
        transform(non_digit_positions, lambda pos: overlay(text, lit(""), pos, 1))
    )


def _name_variants() -> Column:
    """Build an array of ``(text, cost, whole_side)`` for the full name and its shortened forms.

    A shortened form drops one word, or a run of leading or trailing words. It must join only to
    full names, or all wards would match on "ward". ``whole_side`` therefore marks which side must
    hold the full name; two full names join on the value for the old side.
    """
    words = col("core_words")
    is_old = col("is_old")

    def build_variant(text: Column, cost: float, whole_side: Column) -> Column:
        return struct(
            text.alias("text"), lit(cost).alias("cost"), whole_side.alias("whole_side")
        )

    def drop_words_at(_: Column, index: Column) -> Column:
        before = F.slice(words, 1, index)
        after = F.slice(words, index + 2, size(words))
        return array(
            *(
                array_join(remaining, "")
                for remaining in (before, after, concat(before, after))
            )
        )

    shortened_names = array_distinct(flatten(transform(words, drop_words_at)))
    full_variants = array(
        *(build_variant(col("core"), SAME_FORM, side) for side in (is_old, lit(True)))
    )
    return array_union(
        transform(
            shortened_names, lambda text: build_variant(text, FEWER_WORDS, ~is_old)
        ),
        full_variants,
    )


def _split_old_and_new(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    return names.filter("is_old"), names.filter("NOT is_old")


def _join_candidate_pairs(
    old: DataFrame, new: DataFrame, keys: list[str], extra_cost: Column | float = 0.0
) -> DataFrame:
    """Join old and new names on state and ``keys``, and compute the ``cost`` of each pair.

    The merge hint prevents a broadcast join, as Spark's size estimate ignores the exploded variants.
    """
    size_gap = zeroifnull(F.abs(col("old.log_size") - col("new.log_size")))
    cost = (
        col("old.cost")
        + col("new.cost")
        + extra_cost
        + MAX_SIZE_COST * size_gap / (1 + size_gap)
    )
    names = [
        col("old.county_name").alias("county_name"),
        col("new.county_name").alias("matched_name"),
    ]
    joined = old.alias("old").join(new.hint("merge").alias("new"), [*keys, "state"])
    return joined.select("state", *names, cost.alias("cost"))


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Keep the lowest-cost pair per old name, then the lowest-cost remaining pair per new name."""
    for group_column, match_column in (
        ("county_name", "matched_name"),
        ("matched_name", "county_name"),
    ):
        best = F.min(struct("cost", match_column)).alias("best")
        pairs = (
            pairs.groupBy("state", group_column)
            .agg(best)
            .select("state", group_column, "best.*")
        )
    return pairs.select(*COUNTY_KEY, "matched_name")
