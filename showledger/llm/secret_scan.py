"""Finding and redacting passwords, tokens and keys, with SQL functions only.

A generous pattern proposes candidates. Most are hashes, ids, names and placeholders, and a random
forest that has learnt from labelled findings tells those from secrets. It sees a candidate's
length, its changes between kinds of characters, how much of it dictionary words cover, the path of
its document and the words around it. The scan is one projection and shuffles nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    xxhash64,
)

from showledger.functions.text import literal, quoted
from showledger.llm.forest import fit_forest_sql
from showledger.sources.scratch import staged

MAX_TRAINING_FINDINGS = 50_000
PLACEHOLDER = "[SECRET]"

# Words that identifiers, paths and placeholders are commonly made of.
DICTIONARY = """
    access account admin api app application array auth base buffer build cache change check class
    client code com config connection content context controller count create data date default
    delete demo dev document dummy element enter env error event example factory fake false field
    file folder form get handler here home host http image index info input insert item java json
    key lib list load local log mail main manager message model module name new none null number
    object option output page password path placeholder post private project provider public query
    read redacted replace request required response result sample secret server service session
    set setting source src state status store string system table test text time todo token true
    type undefined update url user util value version view web with write your
""".split()

# Words that announce a secret, and words that announce a harmless value of the same look.
SECRET_KEYWORDS = """
    apikey auth authorization bearer credential credentials key pass passphrase passwd password pwd
    secret token
""".split()
BENIGN_KEYWORDS = """
    build checksum commit digest etag example file fingerprint hash id integrity md name order path
    public request revision sha trace url uuid version
""".split()

# How the keys of well-known services, signed web tokens and private key files begin.
KEY_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "rk_live_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

_TREES, _DEPTH = 24, 12
_CONTEXT_CHARS = 48

_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,8}-----"
    r"(?:[\s\S]{0,16000}?-----END [A-Z ]{0,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
)
_URL_PASSWORD_PATTERN = r"(?<=:)(?=[^\s:/@]{4,200}+@)(?<=://[^\s:/@]{1,40}:)[^\s:/@]++"
_VALUE_CHAR_CLASS = r"""[!-~&&[^"'`,;=:()\[\]\\]]"""
_ASSIGNED_VALUE_PATTERN = (
    rf"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//){_VALUE_CHAR_CLASS}{{6,}}(?<!\.)={{0,2}}"""
)
_STANDALONE_TOKEN_PATTERN = (
    r"(?<![\w+/.-])(?=[\w+/.-]{16})(?=[\w+/.-]+?[0-9A-Z])[\w+/.-]{16,}(?<!\.)={0,2}"
)
# A name that is assigned to is no candidate itself. The first test spares most characters the rest.
_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_PATTERN}|{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}"
    rf"""|(?=\S{{16}})(?![A-Za-z_.-]{{16,80}}+["']? ?[=:] ?["']?[\w+/]){_STANDALONE_TOKEN_PATTERN})"""
)
# Every candidate has or follows one of these.
_PREFILTER_PATTERN = r"[0-9=:]|[\w+/.-][A-Z]"


@dataclass(frozen=True)
class SecretModel:
    """A forest as SQL over the struct `features`, and the dictionary that it was trained with."""

    votes: str
    dictionary: tuple[str, ...]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Learn from findings: a `value`, the text `before` and `after` it, `path` and `is_secret`.

    A uniform sample of at most `max_findings` distinct findings is used. Those without a value or
    a label are ignored, and other nulls are empty. Without any, every candidate counts as a secret.
    """
    parts = [
        coalesce(name, lit("")).alias(name) for name in ("before", "after", "path")
    ]
    usable = findings.select(
        "value", *parts, col("is_secret").cast("double").alias("label")
    )
    usable = usable.filter("value != '' AND label IS NOT NULL").distinct()
    drawn = usable.orderBy(xxhash64(*usable.columns)).limit(max_findings)
    features = _features_sql("value", "before", "after", "path", dictionary)
    with staged(drawn.selectExpr("label", f"inline(array({features}))")) as rows:
        labels = [row.label for row in rows.select("label").distinct().collect()]
        if len(labels) < 2:
            return SecretModel(f"{max(labels, default=1.0)}D", tuple(dictionary))
        votes = fit_forest_sql(rows, "label", "features", _TREES, _DEPTH)
    return SecretModel(votes, tuple(dictionary))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Scan every whole text. `path` may name a column that tells where a document came from.

    Returns, for each input row: `doc_id`, `n_candidates`, `n_secrets`, the `secrets` (`start` in
    characters from 0, `length`, and `probability`, which is `threshold` or more) and
    `redacted_text`, in which `PLACEHOLDER` stands for each of them.

    A null text has no candidates and stays null, and a null path is empty. Repeated rows and rows
    without `doc_id` are scanned like any other, other columns are ignored, and an empty table
    gives an empty result.
    """
    scan = _build_scan_column(model, path, threshold)
    return docs.select("doc_id", inline(array(scan)))


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """The same rows and columns, with `text` redacted as `scan_secrets` does it."""
    return docs.withColumn(
        "text", explode(array(_build_scan_column(model, path, threshold).redacted_text))
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """SQL that computes `value` once and calls it `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _build_scan_column(
    model: SecretModel, path: str | None, threshold: float
) -> Column:
    """A struct of the scan's columns. The text is cut into candidates and the gaps around them."""
    pattern = literal(_CANDIDATE_PATTERN)
    origin = f"string({quoted(path)})" if path else "''"
    before = "concat_ws('', get(gaps, i - 1), get(found, i - 1), gaps[i])"
    features = _features_sql(
        "value", before, "gaps[i + 1]", "doc.path", model.dictionary
    )
    # Running totals of the lengths, by adding the total 1, 2, 4, ... places before.
    ends = """aggregate(
        sequence(0, int(log2(size(found) + 1))),
        transform(found, (value, i) -> length(gaps[i]) + length(value)),
        (sums, n) -> transform(sums, (sum, i) -> sum + coalesce(get(sums, i - shiftleft(1, n)), 0))
    )"""
    finding = """named_struct(
        'start', bigint(stop - length(found[i])),
        'length', bigint(length(found[i])),
        'probability', votes[i]
    )"""
    secret = f">= {float(threshold)}D"
    shown = f"if(get(votes, i) {secret}, {literal(PLACEHOLDER)}, get(found, i))"
    result = f"""named_struct(
        'n_candidates', bigint(size(found)),
        'n_secrets', bigint(size(filter(votes, share -> share {secret}))),
        'secrets', filter(transform({ends}, (stop, i) -> {finding}), it -> it.probability {secret}),
        'redacted_text', if(
            size(found) = 0,
            doc.text,
            array_join(transform(gaps, (gap, i) -> concat_ws('', gap, {shown})), '')
        )
    )"""
    proposed = f"regexp_extract_all(doc.text, {pattern}, 0)"
    bindings = {
        "doc": f"named_struct('text', string(text), 'path', coalesce({origin}, ''))",
        "found": f"if(doc.text RLIKE {literal(_PREFILTER_PATTERN)}, {proposed}, array())",
        "gaps": f"if(size(found) > 0, split(doc.text, {pattern}), array())",
        "votes": f"transform(found, (value, i) -> {_let_sql('features', features, model.votes)})",
    }
    for name, value in reversed(bindings.items()):
        result = _let_sql(name, value, result)
    return expr(result)


def _features_sql(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> str:
    """SQL for the struct of a candidate's features, from SQL for its four texts."""

    def count(text: str, pattern: str) -> str:
        return f"size(regexp_extract_all({text}, {literal(pattern)}, 0))"

    def share(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, {literal(pattern)}, '')) / length({value})"

    def has(text: str, pattern: str) -> str:
        return f"{text} RLIKE {literal(pattern)}"

    def any_of(words: Sequence[str]) -> str:
        return "|".join(rf"\Q{word}\E" for word in sorted(words, key=len, reverse=True))

    def cue(words: Sequence[str]) -> str:
        return f"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{any_of(words)})(?![a-z])"

    before = f"right({before}, {_CONTEXT_CHARS})"
    after = f"left({after}, {_CONTEXT_CHARS})"
    last = r"(?: is)?[^A-Za-z]*\z"
    runs = "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
    features = {
        "length": f"length({value})",
        "transitions": f"({count(value, runs)} - 1) / length({value})",
        "digit_transitions": f"{count(value, '[A-Za-z][0-9]')} / length({value})",
        "variety": f"size(array_distinct(split({value}, ''))) / least(length({value}), 16)",
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hexadecimal": share("[0-9a-fA-F]"),
        "separators": share("[-_./]"),
        "dictionary": share(f"(?i){any_of(dictionary)}"),
        "key_prefix": has(value, f"^(?:{any_of(KEY_PREFIXES)})"),
        "template": has(value, r"^(?:[<{%]|\$[{A-Z])"),
        "sample_path": has(path, "(?i)test|example|sample|fixture|docs?/|readme|lock"),
        "config_path": has(path, r"(?i)\.env|config|credential|secret|settings"),
        "assigned": has(before, r"""[=:] ?["']?\z"""),
        "in_address": f"{has(before, '://[^ :/@]+:$')} AND {has(after, '^@')}",
        "secret_cue_last": has(before, cue(SECRET_KEYWORDS) + last),
        "harmless_cue_last": has(before, cue(BENIGN_KEYWORDS) + last),
        "secret_cues": count(f"concat({before}, ' ', {after})", cue(SECRET_KEYWORDS)),
        "harmless_cues": count(f"concat({before}, ' ', {after})", cue(BENIGN_KEYWORDS)),
    }
    return f"struct({', '.join(f'double({sql}) AS {name}' for name, sql in features.items())})"
