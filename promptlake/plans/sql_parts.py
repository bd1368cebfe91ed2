"""SQL fragments shared by the reference queries: text rules and the latest-revision view.

The reference queries are plain SQL over the tables registered as views
under their names (DuckDB dialect); they restate what each job computes so
tests can compare the two.
"""

from promptlake.functions.text import WHITESPACE_CLASS

WS = WHITESPACE_CLASS


def clean(x: str) -> str:
    """SQL for: null to '', white-space runs to one space, ends trimmed."""
    return f"trim(regexp_replace(coalesce({x}, ''), '[{WS}]+', ' ', 'g'))"


def words(x: str) -> str:
    """SQL for the number of maximal runs of non-white-space."""
    return f"len(regexp_extract_all(coalesce({x}, ''), '[^{WS}]+'))"


def norm_label(x: str) -> str:
    """SQL for a value trimmed of white space and lowercased; null stays null."""
    return f"lower(regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g'))"


FORMAT_TAGS = (
    "coalesce(array_to_string(list_slice(list_filter(list_transform(tags, lambda t: "
    + clean("t") + "), lambda t: t <> ''), 1, 4), ', '), '')"
)

CONFIG_B = (
    "concat_ws(chr(10), "
    f"CASE WHEN {clean('title')} <> '' THEN 'Title: ' || {clean('title')} END, "
    f"CASE WHEN {clean('category')} <> '' THEN 'Category: ' || {clean('category')} END, "
    f"CASE WHEN {clean('subcategory')} <> '' THEN 'Subcategory: ' || {clean('subcategory')} END, "
    f"CASE WHEN {FORMAT_TAGS} <> '' THEN 'Tags: ' || {FORMAT_TAGS} END, "
    f"CASE WHEN {clean('content')} <> '' THEN 'Content: ' || {clean('content')} END)"
)

_REVISION_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "version", "likes", "content", "author_reputation", "fork_count", "upvotes", "downvotes", "views", "uses",
    "created_at", "title", "category", "subcategory", "tags", "has_placeholders", "placeholders", "difficulty",
    "language", "target_model"])

LATEST = f"""latest AS (
  SELECT * EXCLUDE (_rn, _n) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_REVISION_ORDER}) AS _rn,
           count(*) OVER (PARTITION BY id) AS _n
    FROM prompts) WHERE _rn = 1)"""

LATEST_WITH_COUNT = f"""latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_REVISION_ORDER}) AS _rn,
           count(*) OVER (PARTITION BY id) AS n_rows
    FROM prompts) WHERE _rn = 1)"""

INPUTS = f"""inputs AS (
  SELECT id, title, category, subcategory, tags, content,
         {clean('content')} AS text_config_a, {CONFIG_B} AS text_config_b
  FROM latest)"""

FOUND_PLACEHOLDERS = (
    "list_filter(list_filter(list_transform(regexp_extract_all(coalesce(content, ''), '\\{\\{([^{}]*)\\}\\}', 1), "
    f"lambda s: regexp_replace(s, '^[{WS}]+|[{WS}]+$', '', 'g')), lambda s: s <> ''), "
    "lambda x, i: list_position(list_filter(list_transform(regexp_extract_all(coalesce(content, ''), "
    f"'\\{{\\{{([^{{}}]*)\\}}\\}}', 1), lambda s: regexp_replace(s, '^[{WS}]+|[{WS}]+$', '', 'g')), "
    "lambda s: s <> ''), x) = i)"
)


def valid_vector(v: str, dim: int = 384) -> str:
    """SQL: non-null, `dim` finite values, not all zero."""
    return (f"({v} IS NOT NULL AND len({v}) = {dim} "
            f"AND NOT list_bool_or(list_transform({v}, lambda x: x IS NULL OR isnan(x) OR isinf(x))) "
            f"AND list_bool_or(list_transform({v}, lambda x: x <> 0)))")


def cosine(a: str, b: str) -> str:
    """SQL: cosine of two float lists in double."""
    return (f"(list_dot_product({a}::DOUBLE[], {b}::DOUBLE[]) / (sqrt(list_dot_product({a}::DOUBLE[], {a}::DOUBLE[])) "
            f"* sqrt(list_dot_product({b}::DOUBLE[], {b}::DOUBLE[]))))")


USABLE = f"""usable AS (
  SELECT id, model, config, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY id, model, config ORDER BY encoded_at DESC, embedding DESC) AS _rn
    FROM prompt_vectors WHERE model = 'encoder-small-v1' AND {valid_vector('embedding')}) WHERE _rn = 1)"""

COLLECTIONS = f"""{LATEST}, {USABLE},
coll AS (
  SELECT u.config AS collection, l.id, l.content AS document, u.embedding,
         struct_pack(title := l.title, category := l.category, subcategory := l.subcategory, tags := l.tags)
           AS metadata
  FROM latest l JOIN usable u ON u.id = l.id)"""

QUERIES = f"""q AS (
  SELECT config, query_id, max(embedding) AS embedding FROM query_vectors
  WHERE model = 'encoder-small-v1' AND {valid_vector('embedding')} GROUP BY config, query_id)"""

TOP10 = f"""{COLLECTIONS}, {QUERIES},
s AS (SELECT q.config, q.query_id, c.id, round({cosine('q.embedding', 'c.embedding')}, 6) AS score
      FROM q JOIN coll c ON c.collection = q.config),
hits AS (SELECT config, query_id, rank::BIGINT AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY config, query_id ORDER BY score DESC, id) AS rank FROM s)
  WHERE rank <= 10)"""


def hashed(name: str, src: str, keys: list[str], text: str, dim: int = 384) -> str:
    """CTEs ending in `name`: the non-zero buckets (keys, bucket, value FLOAT) of each text's hashing vector."""
    k = ", ".join(keys)
    return f"""{name}_tok AS (SELECT {k}, unnest(regexp_extract_all(lower({text}), '[\\pL\\pN]+')) AS token FROM {src}),
{name}_sum AS (SELECT {k}, (('0x' || substr(md5(token), 1, 8))::UBIGINT % {dim})::BIGINT AS bucket,
                      sum(CASE WHEN substr(md5(token), 9, 1) < '8' THEN 1 ELSE -1 END) AS s
               FROM {name}_tok GROUP BY ALL),
{name}_nz AS (SELECT * FROM {name}_sum WHERE s <> 0),
{name}_n AS (SELECT {k}, sqrt(sum(s * s)::DOUBLE) AS n FROM {name}_nz GROUP BY ALL),
{name} AS (SELECT z.{", z.".join(keys)}, z.bucket, (z.s / nn.n)::FLOAT AS value
           FROM {name}_nz z JOIN {name}_n nn USING ({k}))"""


def dense(name: str, src: str, keys: list[str], sparse: str, dim: int = 384) -> str:
    """CTE `name`: (keys, embedding FLOAT[dim]) from the sparse buckets of every row of `src`."""
    k = ", ".join(f"r.{c}" for c in keys)
    on = " AND ".join(f"h.{c} = r.{c}" for c in keys)
    return f"""{name} AS (
  SELECT {k}, list(coalesce(h.value, 0::FLOAT) ORDER BY b.b) AS embedding
  FROM (SELECT DISTINCT {", ".join(keys)} FROM {src}) r CROSS JOIN range({dim}) b(b)
  LEFT JOIN {sparse} h ON {on} AND h.bucket = b.b
  GROUP BY {k})"""


def hashed_scores(name: str, q: str, qkeys: list[str], d: str, dkeys: list[str], pairs: str) -> str:
    """CTE `name`: (pairs' columns, score) cosine of sparse query and document vectors, rounded to 6 decimals.

    `pairs` lists the candidate (query, document) pairs; a pair without shared buckets scores 0.
    """
    qn = ", ".join(qkeys)
    dn = ", ".join(dkeys)
    qon = " AND ".join(f"p.{c} = qq.{c}" for c in qkeys)
    don = " AND ".join(f"p.{c} = dd.{c}" for c in dkeys)
    return f"""{name}_qn AS (SELECT {qn}, sqrt(sum(value::DOUBLE * value::DOUBLE)) AS n FROM {q} GROUP BY ALL),
{name}_dn AS (SELECT {dn}, sqrt(sum(value::DOUBLE * value::DOUBLE)) AS n FROM {d} GROUP BY ALL),
{name}_dot AS (SELECT p.*, sum(qq.value::DOUBLE * dd.value::DOUBLE) AS dot
               FROM {pairs} p JOIN {q} qq ON {qon} JOIN {d} dd ON {don} AND dd.bucket = qq.bucket GROUP BY ALL),
{name} AS (SELECT p.*, round(coalesce(x.dot, 0) / (a.n * b.n), 6) AS score
           FROM {pairs} p JOIN {name}_qn a ON {qon.replace('qq.', 'a.')} JOIN {name}_dn b ON {don.replace('dd.', 'b.')}
           LEFT JOIN {name}_dot x ON {" AND ".join(f"x.{c} = p.{c}" for c in qkeys + dkeys)})"""
