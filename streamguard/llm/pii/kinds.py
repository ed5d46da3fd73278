"""PII kind definitions: candidate patterns and the per-kind rules used by the labelers.

The patterns run in linear time and constant stack space. They use possessive quantifiers, and match only at the start
of a run of their first character or at the end of the previous match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire Daniel David
    Elizabeth Emily Emma Francisco François George Hans Helen Isabel Isabelle James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria María Marie Mary
    Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

# Frequently capitalised words that are not person names, plus placeholder values.
COMMON_WORDS = """
    all and are as at by das de del der des die el for from in is la le les los of on que the this to und was with
    avenue bank city college company foundation general hospital license public road school street university
    changeme dummy placeholder redacted sample
""".split()

# Context keywords indicating that the following number or name is not PII.
NEGATIVE_CUES = "build checksum commit hash invoice isbn md5 order release revision serial sha sha1 sku version".split()

_DIGIT = "[0-9]"
_MAILBOX_CHAR = r"[A-Za-z0-9._%+-]"
_KEY_CHAR = r"[A-Za-z0-9_-]"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. All string fields except `name` are regular expressions."""

    name: str
    pattern: str
    # Prefilter that every match contains; texts without it are skipped.
    needs: str | None
    # The canonical format of a value, and the context keywords that precede one.
    shape: str | None
    cues: str
    # Gazetteer pattern to search for in the value.
    listed: str | None = None
    check: Callable[[Column], Column] | None = None
    # Matches of a base kind are accepted if and only if they pass `check`, regardless of the classifier score.
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(min_digits, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_CARD_CUES = "account|amex|card|carte|karte|mastercard|tarjeta|visa"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX_CHAR})){_MAILBOX_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        shape=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
        cues="contact|correo|courriel|email|mail|mailto|write",
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGIT,
        shape=r"[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        cues="address|client|host|ip|server",
        check=_has_valid_octets,
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        needs=_DIGIT,
        shape=r"[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        cues=_CARD_CUES,
        listed="^(?:35|4|5[1-5]|6011|62|65)",
        check=lambda value: _passes_luhn(value, 16),
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=_DIGIT,
        shape=r"\+[1-9][0-9]{0,2}(?:[\x20.-]?\(?[0-9]{1,4}\)?){2,6}",
        cues=_PHONE_CUES,
        listed=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)",
        check=lambda value: length(_extract_digits(value)).between(8, 15),
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+][(0-9])[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
        needs=_DIGIT,
        shape=r"\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9]{2,4}[\x20/].*",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        needs=_DIGIT,
        shape=r"[0-9]{4}([\x20-]?)[0-9]{6}\1[0-9]{3,5}",
        cues=_CARD_CUES,
        listed="^3[04678]",
        check=lambda value: _passes_luhn(value, 13),
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9])",
        needs=_DIGIT,
        shape="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="social security|ssn",
        check=lambda value: ~value.rlike("^(?:000|666|9)|^.{4}00|0000$"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<![A-Z0-9]{2})[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[0-9]{1,3})?",
        needs=_DIGIT,
        shape=None,
        cues="account|compte|cuenta|iban|konto",
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        check=_passes_mod_97,
    ),
    PiiKind(
        "secret",
        rf"(?<!{_KEY_CHAR})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z]){_KEY_CHAR}{{20,}}+",
        needs=_DIGIT,
        shape=None,
        cues="api_key|apikey|bearer|key|passwd|password|secret|token",
        listed="^(?:AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xox[bp]-)",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}+",
        needs=None,
        shape=None,
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|prof|señor|señora|signed",
        listed=rf"(?:^|\x20)(?:{'|'.join(GIVEN_NAMES)})\x20",
    ),
)
