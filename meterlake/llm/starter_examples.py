"""Synthetic training examples for bootstrapping the scanners on an unlabelled corpus.

All values are randomly generated from publicly documented formats; none is real user data. Union
them with your own labelled rows to improve detection.
"""

from __future__ import annotations

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm.pii_features import luhn_sum
from meterlake.llm.secret_scan import EXAMPLE_SCHEMA, ORDINARY
from meterlake.sources.tables import create_local_df

_WORDS = """
    the of and to in is it at on by for with from or as be this that was are a we you not dot
    der die und ist mit le la les de et un el los que y en
    account address builder client config content data default factory file handler image index
    manager message name number order page report request server service table user value window
""".split()

# In a template, <name> samples one value from this table, <name3> three, and <name1-4> one to four.
_PLACEHOLDER_CHOICES = {
    "d": digits,
    "n": digits[2:],
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "letter": ascii_letters,
    "alnum": ascii_letters + digits,
    "urlsafe": ascii_letters + digits + "-_",
    "keyid": ascii_uppercase + "234567",
    "byte": [str(value) for value in range(256)],
    "month": [f"{value:02d}" for value in range(1, 13)],
    "year": [str(value) for value in range(1900, 2040)],
    "word": _WORDS,
    "Word": [word.title() for word in _WORDS],
    "WORD": [word.upper() for word in _WORDS],
    "top": "com org net edu gov io info de fr es uk".split(),
    "user": ["<lower3-9>", "<lower3-9>", "<lower3-7>.<lower3-8>", "<lower4-7><d1-4>"]
    + [
        "<lower3-7>.<d1-2>",
        "<lower3-6>_<lower3-6>",
        "<lower3-6>-<lower3-6>",
        "<lower5>+<lower4>",
    ],
    "sep": r" | |  |    |, |, |,|_| + | - | * |/|\|; |) (".split("|"),
    "figure": ["<d1-2>", "<d1-4>", "<d1-5>", "<d1-3>.<d1-4>", "<year>", "-<d1-3>"],
    "entry": ["<sep><figure>"],
    "host": ["<lower4-9>", "<lower4-9>", "<lower4><d>"],
}

# Templates for each kind of PII, and the cue words that often precede it.
_PII_FORMATS = {
    "email": """
        <user>@<host>.<top> | <user>@<host>.<host>.<top> | <user>@<host>-<host>.<top>
        <user> @ <host>.<top> | <user> at <host> dot <top> | <user> AT <host> DOT <top>
        <user> [at] <host> [dot] <top> | <user>[at]<host>[dot]<top> | <user>[at]<host>.<top>
        <user> (at) <host> (dot) <top> | <user>(at)<host>.<top> | <user> [at] <host>.<top>
        <lower5> dot <lower5> at <host> dot <top> | <user> at <host> dot <host> dot <top>
    """,
    "ip": """
        <byte>.<byte>.<byte>.<byte> | 10.<d>.<d>.<byte> | <byte>[.]<byte>[.]<byte>[.]<byte>
        <byte>.<byte>.<byte>[.]<byte> | 2<d3>:<hex3-4>::<hex1-4>
        <hex4>:<hex4>:<hex4>:<hex1-4>:<hex1-4>:<hex4>:<hex3-4>:<hex4>
        2<d3>:<hex3-4>:<hex4>::<hex4>:<hex3-4>:<hex4> | fe80::<hex4>:<hex2-4>:<hex3-4>:<hex3-4>
    """,
    "card": """
        4<d15> | 5<d15> | 37<d13> | 4<d3> <d4> <d4> <d4> | 5<d3> <d4> <d4> <d4>
        5<d3>-<d4>-<d4>-<d4> | 4<d3>.<d4>.<d4>.<d4> | 4<d3>/<d4>/<d4>/<d4> | 34<d2> <d6> <d5>
    """,
    "phone": """
        +1 (<n><d2>) <n><d2>-<d4> | +1-<n><d2>-<n><d2>-<d4> | +<n><d> <d2-3> <d3-4> <d4>
        +<n><d10-11> | +33 <n> <d2> <d2> <d2> <d2> | (<n><d2>) <n><d2>-<d4> | <n><d2>-<n><d2>-<d4>
        <n><d2>.<n><d2>.<d4> | 1-800-<n><d2>-<d4> | 0<n> <d2> <d2> <d2> <d2> | 0<d2> <d4> <d4>
        (0<d2-3>) <d6-8> | +1 <n><d2> <n><d2> <d4>
    """,
}
_PII_CUES = {
    "email": "email | e-mail: | mail | write to | contact | From: | correo | courriel",
    "ip": "ip | IP: | address | host | server | from | client",
    "card": "card | card: | visa | mastercard | card number | Karte | carte | tarjeta",
    "phone": "call | phone | phone: | tel | Tel. | fax | mobile | call me at | Telefon | teléfono",
}
# These formats are labelled as phone numbers only when preceded by a cue word.
_CUED_PHONE_FORMATS = (
    "<n><d9> | <n><d2> <n><d2> <d4> | <n><d2>-<d4> | 0<d2-4> <d6-7> | <n><d2> <d3> <d3>"
)

# Hard negatives: numbers and names that resemble PII.
_HARD_NEGATIVE_FORMATS = f"""
    <n> | <n><d1-5> | <year> | <year>-<month>-<month> | <month>/<month>/<year> | <month>/<d2>
    <month>.<month>.<year> | <year>-<year> | (<year>) <n><d2>-<n><d2> | <month>:<d2>
    <month>:<d2>:<d2> | <year>-<month>-<month> <month>:<d2>:<d2> | $<n><d0-3>.<d2> | <d>.<d>
    <n><d0-2>,<d3>,<d3> | <n><d0-2>.<d3>.<d3> | <n> <d3> <d3> | version <d>.<d1-2>.<d1-2>
    v<d>.<d> | <d2>.0.<n><d3-4>.<d1-3> | <d2>.<d6>, -<d2>.<d6> | <d>.<d8-15> | <d1-2>%
    ISBN 978-<d>-<d3>-<d5>-<d> | order <d6-12> | id <d8-12> | #<d4-9> | <d2> <d2> <d1-3> <d1-3>
    <year> <year> <year> | <d1-3>, <d1-3>, <d1-3> | <hex32-40> | AKIA<keyid16> | @<lower4-9>
    <hex8>-<hex4>-<hex4>-<hex4>-<hex12> | <lower5>@<d>.<d>.<d> | <n> @ $<d2>.<d2> | dot <word>
    the dot com <word> | at the dot | polka dot | www.<host>.<top>/<d3> | <lower4><d1-3>
    <n><d2>.<n>6<d>.<n><d2>.<n><d2> | <lower3>-<lower2> <d>.<d> | {_CUED_PHONE_FORMATS}
    <month>:<d2>:<d2>+<month>00 | UTC+<month>00 | <d>.<d2-8>e+<d1-4> | U+<d4> | +<d1-5>
    <figure><entry2-8> | <figure><entry2-8> | [<figure><entry3-8>] | <figure><entry3-8>
    <year>, <year>, <year>, <year>, <year> | <d4>  <d4>  <d4>  <d4>  <d4> | <d5>_<d5>_<d5>
"""

# Templates for credentials and non-credential long tokens, keyed by (kind, format).
_SECRET_FORMATS = {
    ("access", "cloud key id"): "AKIA<keyid16> | ASIA<keyid16>",
    ("access", "cloud API key"): "AIza<urlsafe35>",
    ("access", "code host token"): "ghp_<alnum36> | gho_<alnum36> | ghs_<alnum36>",
    ("access", "personal access token"): "glpat-<urlsafe20>",
    ("access", "package registry token"): "npm_<alnum36>",
    (
        "access",
        "chat token",
    ): "xoxb-<d10-13>-<d10-13>-<alnum24> | xoxp-<d10-13>-<d10-13>-<alnum24>",
    ("access", "payment key"): "sk_live_<alnum24-34> | rk_live_<alnum24-34>",
    ("hex", "lower-case key"): "<hex32> | <hex40> | <hex64>",
    ("hex", "upper-case key"): "<HEX32> | <HEX40> | <HEX64>",
    (ORDINARY, "names"): """
        <word><Word3-6> | <Word3-6><d0-2> | <word>_<word>_<word>_<word> | <WORD>_<WORD>_<WORD>
        <word>-<word>-<word>-<word>-<year> | <top>.<word>.<word>.<Word2-3> | <word4-7> | <WORD4-7>
    """,
    (ORDINARY, "paths and numbers"): """
        /<word>/<word>/<word2>.<lower3> | www.<word2>.<top>/<word>/<d2-6> | <d16-40> | <d>.<d15>
        <hex8>-<hex4>-<hex4>-<hex4>-<hex12> | <word>_<year>-<month>-<month>_<d6>.<lower3>
    """,
}


def personal_data(spark: SparkSession, rows: int = 5000, seed: int = 0) -> DataFrame:
    """Generate lines of ``text`` with labelled PII ``spans``, mixed with hard negatives."""
    rng = random.Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_local_df(
        spark, (_generate_labelled_line(rng) for _ in range(rows)), schema
    )


def generate_credentials(
    spark: SparkSession, per_format: int = 300, seed: int = 0
) -> DataFrame:
    """Generate credentials in known formats and ordinary long tokens for ``secret_scan.fit``."""
    rng = random.Random(seed)
    rows = [
        (*label, _fill_template(_choose_option(templates, rng), rng))
        for label, templates in _SECRET_FORMATS.items()
        for _ in range(per_format)
    ]
    return create_local_df(spark, rows, EXAMPLE_SCHEMA)


def _choose_option(options: str, rng: random.Random) -> str:
    return rng.choice(options.strip().replace("\n", "|").split("|")).strip()


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        count = rng.randint(int(match[2] or 1), int(match[3] or match[2] or 1))
        return _fill_template(
            "".join(rng.choices(_PLACEHOLDER_CHOICES[match[1]], k=count)), rng
        )

    return re.sub(r"<([A-Za-z]+)(\d*)-?(\d*)>", expand_placeholder, template)


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    body = _fill_template(_choose_option(_PII_FORMATS["card"], rng), rng)[:-1]
    checksum = -luhn_sum(re.sub(r"\D", "", body) + "0") + (
        0 if valid else rng.randint(1, 9)
    )
    return f"{body}{checksum % 10}"


def _generate_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return (cue, value, kind). The cue may be empty, and kind is None for a hard negative."""
    kind = rng.choice([*_PII_FORMATS, "phone", *[None] * 6])
    if kind is None:
        hard_negative = _fill_template(_choose_option(_HARD_NEGATIVE_FORMATS, rng), rng)
        return (
            "",
            (
                _generate_card_number(rng, valid=False)
                if rng.random() < 0.15
                else hard_negative
            ),
            None,
        )
    cue = f"{_choose_option(_PII_CUES[kind], rng)} " if rng.random() < 0.35 else ""
    use_cued_format = kind == "phone" and cue and rng.random() < 0.6
    template = _choose_option(
        _CUED_PHONE_FORMATS if use_cued_format else _PII_FORMATS[kind], rng
    )
    return (
        cue,
        (
            _generate_card_number(rng, valid=True)
            if kind == "card"
            else _fill_template(template, rng)
        ),
        kind,
    )


def _generate_labelled_line(rng: random.Random) -> tuple[str, list[tuple]]:
    def generate_filler() -> str:
        words = [
            "<word> ",
            "<word> ",
            "<lower2-9> ",
            "<lower2-9>, ",
            "<lower2-9>. ",
            "<Word> ",
        ]
        return _fill_template(
            "".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 4]))), rng
        )

    text, spans = generate_filler(), []
    for _ in range(rng.randint(1, 2)):
        cue, value, kind = _generate_mention(rng)
        opening, closing = rng.choice(["()", "<>", '""', *[("", "")] * 20])
        text += cue + opening
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        suffix = rng.choice(["", "", "", "", "", ",", ".", ".", ";", "!!", "**"])
        text += f"{value}{closing}{suffix} {generate_filler()}"
    return text.rstrip(), spans
