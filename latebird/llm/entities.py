"""Regex patterns for detecting PII and secrets, and alphabets for generating surrogate values."""

from typing import NamedTuple

# Common given names by script and gender. A surrogate comes from the same list as the original.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima"
        " Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary"
        " Monika Olivia Patricia Petra Priya Sarah Sofia Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David Diego Francisco George Hans Jacques"
        " James Javier John Joseph José Juan Klaus Louis Luis Manuel Matthew Michael Miguel"
        " Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that mark the next word as a surname.
TITLES = r"(?:Mrs?|Ms|Mx|Dr|Prof|Mme|Mlle|Sra?|Srta)\.?|Miss|Herr|Frau|Monsieur|Madame|Señora?"

# Gendered surname suffixes, which are preserved in surrogates.
GENDERED_ENDINGS = "ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ου|ova|eva|ska|ov|ev|ski"

# Pairs of a lowercase character pattern and its replacement characters. The first match is used.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-åè-ïò-öù-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעפקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文平安林"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "あかさたなはまやらわ"),
    (r"\p{IsHangul}", "김이박최정민서준지현"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)


class EntityPattern(NamedTuple):
    """Regexes for one entity format: a ``cue`` prefix to preserve, then the ``value`` to replace."""

    kind: str
    cue: str
    value: str


WORD_START = r"(?<![A-Za-z0-9À-ԯ])"
WORD_END = r"(?![A-Za-z0-9À-ԯ])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
# A compressed IPv6 address must have a global or local prefix, so code like "face::add" won't match.
_SHORT_IPV6 = (
    r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
    rf"(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
)
_IPV6 = rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_SHORT_IPV6}"
_MAC = r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"
_KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
_SECRET_NAME = (
    r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?"""
)
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)

ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        _SECRET_NAME + r"""(?:=|:(?= ?\S{0,64}\d)) ?["']?""",
        r"""(?=\W{0,4}\p{Alnum})[^\s"']{6,4096}""",
    ),
    EntityPattern("secret", _KEY_PREFIX, r"\p{Alnum}[\w-]{15,255}"),
    EntityPattern(
        "secret", "eyJ", r"\p{Alnum}[\w-]{7,1024}+\.[\w-]{8,4096}+\.[\w-]{8,1024}+"
    ),
    EntityPattern(
        "secret",
        r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s{1,16}",
        r"\p{Alnum}[\p{Alnum}+/=\s]{15,8192}",
    ),
    EntityPattern("secret", "[\"']", r"\p{XDigit}{32,128}" + WORD_END),
    EntityPattern("device", rf"(?={_HEXTET}:)", f"(?:{_IPV6}|{_MAC}){WORD_END}"),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?" + WORD_END
    ),
    EntityPattern(
        "card", "", r"(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\d)"
    ),
    EntityPattern("ssn", "", r"\d{3}-\d{2}-\d{4}(?!\d)"),
    EntityPattern("ip", r"(?=\d)(?<!\d\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityPattern(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"(?:\(\d{3}\)\W{0,5}|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    EntityPattern(
        "phone", r"\+\d{1,3}[ .-]|\+\d", r"\(?\d(?:[ .()-]{0,2}\d){6,12}(?!\d)"
    ),
    EntityPattern(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{TITLES}|{_GIVEN_NAME_PATTERN}) ){{1,4}}(?:\p{{Lu}}\. )?",
        r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?" + WORD_END,
    ),
)

MENTION_PATTERN = (
    WORD_START
    + "(?:"
    + "|".join(f"(?:{pattern.cue}){pattern.value}" for pattern in ENTITY_PATTERNS)
    + ")"
)
