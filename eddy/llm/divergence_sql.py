"""DuckDB statement of the distances between sources, over ``documents``."""

SOURCE_DIVERGENCE_SQL = r"""
with docs as (
    select coalesce(lang, '') as lang, coalesce(source, '') as source, row_number() over () as doc,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents),
words as (select lang, source, doc, unnest(terms) as term from docs),
kept as (select lang, term, count(*) as lang_n from words group by all having count(distinct doc) >= 10),
groups as (select distinct lang, source from docs),
counts as (select lang, source, term, count(*) as n from words semi join kept using (lang, term) group by all),
grid as (
    select g.lang, g.source, k.term, coalesce(c.n, 0) as n, k.lang_n
    from groups g join kept k using (lang) left join counts c using (lang, source, term)),
totals as (
    select *, sum(n) over (partition by lang, source) as total, sum(n) over (partition by lang) as lang_total,
           count(*) over (partition by lang, source) as v
    from grid),
shares as (
    select lang, source, term, n,
           1 + 1000000000::hugeint * (n + 2) // (total::hugeint + 2 * v) as p,
           1 + 1000000000::hugeint * (lang_n + 2) // (lang_total::hugeint + 2 * v) as q
    from totals),
pairs as (
    select a.lang, a.source, 'pair' as part, b.source as item,
           coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::bigint as value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    left join shares x on x.lang = a.lang and x.source = a.source
    left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term
    group by all),
apart as (
    select lang, source, 'term' as part, term as item, ((p - q) * (p - q) // (p + q))::bigint as value
    from shares where n > 0 and p > q)
select *, (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from (select * from pairs union all select * from apart)
qualify part = 'pair' or rank <= 10
"""
