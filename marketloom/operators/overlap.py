"""Connected components of members with overlapping tokens, without a full self-join on token.

Finding the components does not require every edge, so a few anchors per token are compared with
its other members. This connects a million duplicates in one pass. Tokens confined to a single
component cannot cause further merges and are dropped. The rest get more anchors on each iteration,
until no remaining comparison could merge two components. The result is exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.operators.components import find_connected_components
from marketloom.operators.keys import Lookup
from marketloom.session import materialize, materialize_with_metric

INITIAL_ANCHORS = 4
ANCHOR_GROWTH = 4


def find_overlap_components(
    member_tokens: DataFrame,
    member_col: str,
    token_cols: Sequence[str],
    min_shared: int,
) -> DataFrame:
    """Link members sharing at least `min_shared` tokens and return their connected components.

    `member_tokens` has one row per member and token. A member's tokens must fit in one row; a token
    may have any number of members. See `find_connected_components` for the output format.
    """
    shared_tokens = (
        member_tokens.groupBy(*token_cols)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
        .withColumn("token", F.monotonically_increasing_id())
    )
    with_token_ids = Lookup(shared_tokens).join(member_tokens, token_cols)
    active_tokens = with_token_ids.selectExpr(
        f"{member_col} AS member",
        f"{member_col} AS family",
        "token",
        "holders",
        "holders AS outsiders",
        "true AS is_outsider",
    )
    roots, num_anchors = None, INITIAL_ANCHORS
    while True:
        profiles, has_pending = materialize_with_metric(
            _build_token_profiles(active_tokens, min_shared),
            F.bool_or(_has_untried_tokens(num_anchors)),
        )
        edges = _find_verified_edges(profiles, num_anchors, min_shared)
        roots = find_connected_components(
            edges if roots is None else edges.union(roots)
        )
        if not has_pending:
            return roots
        active_tokens = _get_cross_component_tokens(profiles, roots)
        num_anchors = num_anchors * ANCHOR_GROWTH


def _build_token_profiles(active_tokens: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per member that could still gain an edge, with its tokens rarest first.

    Uses prefix filtering: two members that share n tokens also share one outside their n - 1 most
    frequent, so only the rest become `probes`. This excludes placeholders common to all members.
    Members of a component with identical tokens have the same edges and are deduplicated.
    """
    sorted_tokens_sql = "sort_array(collect_list(struct(holders, token, outsiders, is_outsider))) AS held"
    return (
        active_tokens.groupBy("member", "family")
        .agg(F.expr(sorted_tokens_sql))
        .filter(f"size(held) >= {min_shared}")
        .groupBy("family", "held")
        .agg(F.min("member").alias("member"))
        .selectExpr(
            "member",
            "family",
            "held.token AS tokens",
            f"slice(held, 1, size(held) - {min_shared - 1}) AS probes",
            f"pmod(xxhash64(member), {2**52}) / {2**52} AS lot",
        )
    )


def _has_untried_tokens(num_anchors: int) -> Column:
    return F.expr(
        f"exists(probes, p -> p.is_outsider AND lot * p.outsiders >= {num_anchors})"
    )


def _find_verified_edges(
    profiles: DataFrame, num_anchors: int, min_shared: int
) -> DataFrame:
    """Compare about `num_anchors` hash-sampled members per token with its other members."""
    probes = profiles.selectExpr("member", "family", "lot", "inline(probes)")
    anchors = probes.filter(
        f"is_outsider AND lot * outsiders < {num_anchors}"
    ).selectExpr("token", "member AS anchor", "family AS anchor_family")
    candidates = (
        Lookup(anchors)
        .join(probes.select("token", "member", "family"), ["token"])
        .filter("family != anchor_family")
        .select("member", "anchor")
        .distinct()
        .join(profiles.select("member", "tokens"), "member")
    )
    anchor_tokens = profiles.selectExpr("member AS anchor", "tokens AS anchor_tokens")
    edges = (
        Lookup(anchor_tokens)
        .join(candidates, ["anchor"])
        .filter(f"size(array_intersect(tokens, anchor_tokens)) >= {min_shared}")
        .select("member", "anchor")
    )
    return materialize(edges)


def _get_cross_component_tokens(profiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the member-token rows for tokens that span multiple components.

    Every cross-component pair includes a member outside the token's largest component, so only
    those members (`is_outsider`) need to be anchors.
    """
    member_tokens = profiles.join(
        roots.toDF("member", "root"), "member", "left"
    ).selectExpr(
        "member", "coalesce(root, member) AS family", "explode(tokens) AS token"
    )
    token_stats = (
        member_tokens.groupBy("token", "family")
        .agg(F.count("*").alias("n"))
        .groupBy("token")
        .agg(
            F.expr("sum(n) AS holders"),
            F.expr("sum(n) - max(n) AS outsiders"),
            F.expr("max(struct(n, family)).family AS largest"),
        )
        .filter("outsiders > 0")
    )
    is_outside_largest = F.expr("family != largest")
    return (
        Lookup(token_stats)
        .join(member_tokens, ["token"])
        .withColumn("is_outsider", is_outside_largest)
    )
