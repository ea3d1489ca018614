"""Apply URL allow and block rules, propagating blocks to aliases.

Redirects and canonical links group URLs into connected components, each representing one page.
Only DataFrame operations are used, so no Python runs on the executors.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.operators.graph import is_star_forest, large_star, orient_edges
from seismolake.operators.skew import salted_join, with_group_totals
from seismolake.session import Store, scratch_tables, stored

# Captures link and meta tags outside comments and scripts.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_ATTRIBUTE_VALUE_PATTERN = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^<link\b(?=.*\srel\s*=\s*["']?\s*canonical\b).*\shref"""
    + _ATTRIBUTE_VALUE_PATTERN
)
_META_REFRESH_PATTERN = (
    r"""(?is)^<meta\b(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url"""
    + _ATTRIBUTE_VALUE_PATTERN
)
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)(^|&)(utm_[a-z]+|gclid|fbclid)=[^&]*"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches by path prefix
    on its host and all subdomains. The longest rule takes precedence, with ties resolved to allow.

    A page with no matching rule is allowed unless an alias is explicitly blocked and none is
    explicitly allowed; ``blocked_alias`` then holds the lexicographically smallest blocked alias.
    Aliases are linked transitively, in both directions, by the canonical links and refresh tags in
    ``html`` and by the ``url`` and ``target`` of ``redirects``. They need not appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no
    links, rules with nulls are ignored, duplicate rows are preserved, and other columns are
    ignored.
    """
    with scratch_tables(pages.sparkSession) as store:
        pages = store(
            pages.select(
                "page_id", "url", _extract_alias_targets("html").alias("targets")
            )
        )
        links = pages.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        links = store(
            links.select(
                "url", _resolve_url(F.col("target"), F.col("url")).alias("target")
            )
        )
        urls = pages.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        rule_matches = store(
            _match_rules(store(urls.distinct().select(*_url_columns())), rules)
        )
        edges = links.select(
            _normalize_url(F.col("url")), _normalize_url(F.col("target"))
        ).toDF("from", "to")
        blocked_aliases = _find_blocked_aliases(
            _find_alias_components(edges, store), rule_matches
        )
        parsed_pages = pages.select("page_id", *_url_columns())
        url_verdicts = (
            parsed_pages.select("url", "address")
            .distinct()
            .join(rule_matches.drop("address"), "url", "left")
            .join(blocked_aliases, "address", "left")
        )
        alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
        inherited_verdict = F.when(alias.isNull(), "allow").otherwise("block")
        return stored(
            salted_join(
                parsed_pages, url_verdicts.drop("address"), ["url"], "page_id", "left"
            ).select(
                "page_id",
                "host",
                "path",
                "rule",
                F.coalesce("verdict", inherited_verdict).alias("verdict"),
                alias.alias("blocked_alias"),
            )
        )


def _extract_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: Column) -> Column:
    """Strip a URL's scheme, fragment and tracking parameters. Return null if it has no host."""
    query = F.regexp_replace(
        F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), _TRACKING_PARAM_PATTERN, ""
    )
    host_and_path = F.concat(
        F.nullif(_extract_host(url), F.lit("")),
        F.coalesce(F.nullif(_extract_path(url), F.lit("")), F.lit("/")),
    )
    return F.concat(host_and_path, F.regexp_replace(query, "^&*(?=[^&])", "?"))


def _url_columns() -> list[Column]:
    url = F.col("url")
    return [
        url,
        _extract_host(url).alias("host"),
        _extract_path(url).alias("path"),
        _normalize_url(url).alias("address"),
    ]


def _extract_alias_targets(html_col: str) -> Column:
    def extract_target(tag: Column) -> Column:
        target = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(html_col, F.lit(_TAG_PATTERN), 1), extract_target
        ),
        "",
    )


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve a possibly relative ``target`` against the ``base`` URL."""
    base_prefix = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(""))
        .when(target.startswith("//"), F.regexp_extract(base, "^[^:]*:", 0))
        .when(target.startswith("/"), F.regexp_extract(base, "^[^:]*://[^/?#]*", 0))
        .when(target.startswith("?"), F.regexp_extract(base, "^[^?#]*", 0))
        .when(target.rlike("^(#|$)"), F.regexp_extract(base, "^[^#]*", 0))
        .otherwise(
            F.concat(
                F.regexp_extract(base, "^[^:]*://[^/?#]*([^?#]*(?=/))?", 0), F.lit("/")
            )
        )
    )
    origin, path, suffix = (
        F.regexp_extract(
            F.concat(base_prefix, target), "(?s)^([^:]*://[^/?#]*)([^?#]*)(.*)", group
        )
        for group in (1, 2, 3)
    )
    segments = F.aggregate(
        F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/"),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(segment == ".", acc)
        .when(segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1))))
        .otherwise(F.array_append(acc, segment)),
    )
    return F.concat(origin, F.array_join(segments, "/"), suffix)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matching ``url``."""
    rules = rules.where(
        "host != '' AND path IS NOT NULL AND verdict IN ('allow', 'block')"
    ).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        F.col("path").alias("path_prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.expr(
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    suffixes = urls.withColumn("domain", F.explode(F.array_distinct(domains)))
    rule = F.concat("domain", "path_prefix").alias("rule")
    is_allow = F.col("verdict") == "allow"
    precedence = F.struct(F.length(rule), is_allow, F.length("domain"), rule, "verdict")
    return (
        salted_join(suffixes, rules, ["domain"], "url")
        .where(F.col("path").startswith(F.col("path_prefix")))
        .groupBy("url", "address")
        .agg(F.max(precedence).alias("best"))
        .select("url", "address", "best.rule", "best.verdict")
    )


def _find_alias_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each linked ``address`` with the minimum address in its connected ``component``.

    Alternates small-star and large-star steps (Kiveris et al., 2014) using aggregations and joins.
    """
    links = store(orient_edges(edges).distinct())
    while not is_star_forest(links):
        links_with_min = with_group_totals(
            links, ["node"], "component", least=F.min("component")
        )
        min_edge_node = F.when(F.col("component") == F.col("least"), F.col("node"))
        small_star = links_with_min.select(
            F.coalesce(min_edge_node, "component"), "least"
        ).toDF("node", "component")
        links = store(large_star(store(small_star.distinct())).distinct())
    roots = links.select("component", "component").distinct()
    return links.union(roots).toDF("address", "component")


def _find_blocked_aliases(components: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each ``address`` in components that match a block rule and no allow rule."""
    blocked_components = (
        components.join(rule_matches.select("address", "verdict").distinct(), "address")
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"), F.min("verdict").alias("mildest"))
        .where("mildest = 'block'")
    )
    blocked_aliases = salted_join(
        components, blocked_components, ["component"], "address"
    )
    return blocked_aliases.select("address", "blocked_alias")
