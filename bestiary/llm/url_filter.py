"""URL allowlist and blocklist filtering by longest match against a broadcast trie of rules."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import iter_broadcast_blocks
from bestiary.operators.materialize import materialize

VERDICTS = ("allow", "block")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Matches are compared field by field, and the greatest takes precedence.
_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
# Trie edge separating host labels from path segments. Neither can contain a slash.
_HOST_PATH_SEPARATOR = "/"

_Match = tuple[int, int, str, str]
# Maps (node id, label) to a child id, and node id to its rules, keyed by the length and text of their last segment.
_Trie = tuple[dict[tuple[int, str], int], dict[int, dict[int, dict[str, _Match]]]]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_bytes: int = 16 << 20,
) -> DataFrame:
    """Match each page's ``url`` against ``rules`` (``verdict``, ``host``, ``path``), without a shuffle.

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased. The
    path follows, up to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's; a null path matches any path. The longest
    rule (host plus path) takes precedence. Ties are broken by the longer host, then block over allow.

    Adds or replaces the columns ``host``, ``path``, ``rule`` (the matched rule's host and path, or null) and
    ``verdict`` (the matched rule's, or ``default``). Duplicate pages are each evaluated, and either input may be
    empty. Rules are split by measured size into tries of at most ``trie_bytes`` of rules, with one pass per trie.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    result = pages.withColumns(
        {"host": _lower_case(host), "path": path, "rule": F.lit(None).cast(_MATCH_TYPE)}
    )
    normalized_rules = rules.select(
        "verdict", _lower_case(F.col("host")).alias("host"), "path"
    )
    for block_index, block in enumerate(
        iter_broadcast_blocks(normalized_rules, trie_bytes)
    ):
        result = materialize(result) if block_index else result
        result = result.withColumn(
            "rule", F.greatest("rule", _longest_match(pages, _build_trie(block)))
        )
    best_match = F.col("rule")
    return result.withColumns(
        {
            "rule": best_match.rule,
            "verdict": F.coalesce(best_match.verdict, F.lit(default)),
        }
    )


def _build_trie(rules: pa.Table) -> _Trie:
    children, rules_by_node = {}, {}
    for verdict, host, path in zip(*rules.to_pydict().values(), strict=True):
        if verdict not in VERDICTS or not host:
            raise ValueError(
                f"a rule needs a host and one of {VERDICTS}, unlike {(verdict, host, path)}"
            )
        *segments, last_segment = (path or "").split("/")
        node, rule = 0, host + (path or "")
        for label in [*reversed(host.split(".")), _HOST_PATH_SEPARATOR, *segments]:
            node = children.setdefault((node, label), len(children) + 1)
        rules_by_prefix = rules_by_node.setdefault(node, {}).setdefault(
            len(last_segment), {}
        )
        rules_by_prefix[last_segment] = max(
            rules_by_prefix.get(last_segment, ()), (len(rule), len(host), verdict, rule)
        )
    return children, rules_by_node


def _longest_match(pages: DataFrame, trie: _Trie) -> Column:
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array(
            [
                max(_find_matching_rules(broadcast_trie.value, *url), default=None)
                for url in urls
            ],
            _MATCH_ARROW_TYPE,
        )

    return F.arrow_udf(match_urls, _MATCH_TYPE)(
        F.make_valid_utf8("host"), F.make_valid_utf8("path")
    )


def _find_matching_rules(trie: _Trie, host: str, path: str) -> list[_Match]:
    """Return all matching rules, traversing host labels right to left and the path segments under each label."""
    (children, rules_by_node), segments, host_node, matches = (
        trie,
        path.split("/"),
        0,
        [],
    )
    for label in reversed(host.split(".")):
        if (host_node := children.get((host_node, label))) is None:
            break
        node = children.get((host_node, _HOST_PATH_SEPARATOR))
        for segment in segments:
            if node is None:
                break
            for length, rules_by_prefix in rules_by_node.get(node, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    matches.append(match)
            node = children.get((node, segment))
    return matches


def _lower_case(text: Column) -> Column:
    return F.translate(text, _LETTERS.upper(), _LETTERS)
