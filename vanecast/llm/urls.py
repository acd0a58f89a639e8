"""URL allow and block rules that propagate blocks to a page's aliases, using only DataFrame functions.

Redirects and canonical links identify two addresses as the same page. Their connected components form
alias groups, and a block on any member applies to all members that match no rule of their own.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from vanecast.llm.components import connected_components
from vanecast.llm.execution import checkpoint_and_release, skew_aware_join
from vanecast.runtime import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched too, so that tags inside them are skipped.
HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
CANONICAL_TAG_PATTERN = r"""(?is)^link.*\srel\s*=\s*["']?canonical\b"""
REFRESH_TAG_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?([^"'\s]*)"""
REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]*)"""


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict, blocked_alias` for every row of `pages` (`page_id, url, html`).

    A rule (`verdict, host, path`) matches URLs on its host or any subdomain whose path starts with the
    rule's path. Precedence goes to the longest combined host and path, then the longer host, then allow.
    `rule` is the selected rule's host and path.

    A page that matches a rule gets that rule's verdict, so an explicit allow overrides any blocked alias.
    Any other page is blocked if a rule blocks one of its aliases, and allowed otherwise; `blocked_alias`
    is the first such address in sort order. Allows do not propagate, since a page could then bypass a
    block by declaring an allowed page as canonical. Aliases come from canonical links and refresh tags
    anywhere in the HTML and from `redirects` (`url, target`), and need not appear in `pages`. Scheme and
    fragment are ignored.

    A URL that is null or lacks `://` has an empty host and path, no rule and no alias. Null HTML has no
    links. Rules without a host or with an unknown verdict are ignored, and a null rule path matches every
    path. Ids may be null, duplicate rows are preserved, and other columns are ignored. Without rules every
    page is allowed.
    """
    parsed_pages = checkpoint_and_release(
        pages.select(
            "page_id", "url", _extract_link_targets(col("html")).alias("targets")
        )
    )
    links = parsed_pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    aliases = checkpoint_and_release(
        connected_components(_resolve_links(links)).withColumnRenamed("node", "address")
    )

    page_addresses = parsed_pages.select(
        "page_id", address(col("url")).alias("address")
    )
    rule_matches = checkpoint_and_release(
        _match_best_rules(
            page_addresses.select("address").union(aliases.select("address")), rules
        )
    )
    blocked_aliases = aliases.join(
        rule_matches.filter(col("verdict") == BLOCK), "address"
    )
    block_causes = skew_aware_join(
        aliases,
        blocked_aliases.groupBy("component").agg(F.min("address").alias("cause")),
        "component",
    )

    inherited_block = when(isnull("rule"), substr(col("cause"), lit(len("://") + 1)))
    return skew_aware_join(
        page_addresses,
        rule_matches.join(block_causes, "address", "full"),
        "address",
        "left",
    ).select(
        "page_id",
        host(col("address")).alias("host"),
        path(col("address")).alias("path"),
        "rule",
        coalesce("verdict", when(isnull("cause"), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        inherited_block.alias("blocked_alias"),
    )


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return _ascii_lower(_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def address(url: Column) -> Column:
    """Normalize a URL to the key that identifies its page: everything from `://` on, without the fragment."""
    return concat(lit("://"), host(url), path(url), _part(url, 3))


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_link_targets(html: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        target = when(
            tag.rlike(CANONICAL_TAG_PATTERN),
            regexp_extract(tag, CANONICAL_TARGET_PATTERN, 1),
        )
        target = target.when(
            tag.rlike(REFRESH_TAG_PATTERN),
            regexp_extract(tag, REFRESH_TARGET_PATTERN, 1),
        )
        return replace(target, lit("&amp;"), lit("&"))

    return F.filter(
        transform(regexp_extract_all(html, lit(HEAD_TAGS_PATTERN), 1), extract_target),
        lambda target: target != "",
    )


def _resolve_links(links: DataFrame) -> DataFrame:
    """Convert links to edges (`left, right`) between addresses, resolving a relative `target` against its `url`."""
    url, target = col("url"), col("target")
    site_root = concat(lit("://"), host(url))
    base_path = regexp_extract(path(url), r"(?s)^(.*)/", 1)
    absolute_url = (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:|^#|^\z"), lit(None))
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(site_root, target))
        .when(target.startswith("?"), concat(site_root, path(url), target))
        .otherwise(concat(site_root, base_path, lit("/"), target))
    )
    links = links.select("url", absolute_url.alias("target")).filter(
        (host(url) != "") & (host(target) != "")
    )
    target_address = concat(
        lit("://"), host(target), _remove_dot_segments(path(target)), _part(target, 3)
    )
    # Checkpoint so that downstream filters do not each recompute the link resolution.
    return checkpoint_and_release(
        links.select(address(url).alias("left"), target_address.alias("right"))
    )


def _remove_dot_segments(url_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(url_path, r"(/\.\.?)\z", "$1/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(url_path.contains("/."), normalized_path).otherwise(url_path)


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `address, rule, verdict` for each address that matches a rule, using an equi-join on host suffixes."""
    rules = rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    ).filter(col("verdict").isin(ALLOW, BLOCK) & (col("domain") != ""))
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    url_parts = addresses.select(
        "address",
        host(col("address")).alias("host"),
        path(col("address")).alias("path"),
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    host_matches = url_parts.withColumn("domain", explode(suffixes)).join(
        broadcast_if_small(rules), "domain"
    )
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), col("verdict") == ALLOW)
    best_rule = max_by(struct(rule.alias("rule"), "verdict"), precedence).alias("best")
    return (
        host_matches.filter(startswith("path", "prefix"))
        .groupBy("address")
        .agg(best_rule)
        .select("address", "best.*")
    )
