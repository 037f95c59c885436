"""Synthetic training sentences for the personal-data model, for teams without annotated data.

Every value is generated from a template: ``#`` is a random digit, ``~`` a letter, ``^`` a
hexadecimal digit and ``?`` the Luhn check digit.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.functions.expressions import comma_separated
from tillsight.llm.personal_data import NEGATIVE_CUES, CUES, passes_luhn

# Formats that are personal data unless preceded by a negative cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~ [dot] ~~~",
        "~~~.~~~~(at)~~~~~~.~~",
        "~~~~~ ( at ) ~~~~.~~~",
        "~~~~~~{AT}~~~~~.~~~",
        "~~~~~## at ~~~~ dot ~~~",
        "~~~~~~ at ~~~~~~~ dot ~~ dot ~~",
        "~~~~~ @ ~~~~~.~~~",
        "~é~~.##@~~~~#.~~~~~~.~~~",
        "~~~@~ü~~~~.~~",
    ),
    "ip": ("2^^^:^^^:^^^^:^:^^^^:^^^:^^^^:^^^^", "2^^^:^^^::^^^^:^^^:^^^^"),
    "card": (
        "4###.####.####.###?",
        "5### #### #### ###?",
        "4##############?",
        "4###########?",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB##BANK##############",
    ),
}
# Formats that are personal data only when preceded by a matching cue.
_AMBIGUOUS_TEMPLATES = {
    "ip": ("^^^^::^^",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#############",
    ),
    "phone": ("##########", "###-####", "### ### ###", "0### #######", "0##########"),
    "ssn": ("#########", "### ## ####"),
    "birthdate": ("1#/0#/19##", "19##-0#-2#", "#.#.19##", "#/1#/##"),
}
# Hard negatives: formats that only resemble personal data.
_NEGATIVE_TEMPLATES = (
    "1#:3#:5#",
    "^^:^^:^^:^^:^^:^^",
    "~~~::^^^",
    "978-#-###-#####-#",
    "1#.#.3###.##",
    "19##-20##",
    "## ### ###",
    "###.###.###",
    "####.##",
    "##.######",
    "## ## ##",
    "+#.##",
    "+## (#.#)",
    "AB##########",
    "~~~~ at ~~~~~.~~~ dot",
    "~~~~~~ at www.~~~~~~.~~~",
)
_CONTEXT_TYPES = ("cued", "neutral", "cued", "neutral", "countered")
_PREFIXES = ("", "As agreed, ", "Thanks again.\\n", "Update 2: ")
_NEUTRAL_WORDS = ("", "it was", "see", "then", "here is")
_SEPARATORS = (" ", ": ", " is ", " number ", " no. ", " me on ")
_SUFFIXES = ("", ".", " and so on", ", as before", ")", "\\nNext", " 1/30")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``text`` sentences with one value each, annotated in ``spans`` if it is personal."""
    row_rng = KeyedRandom(("id",), seed)
    char_rng = KeyedRandom(("id", "i"), seed)

    def random_choice(salt: str, choices: str, rng: KeyedRandom = row_rng) -> str:
        return f"{choices}[int({rng.integer(salt, 0, f'size({choices}) - 1')})]"

    def to_sql_array(values) -> str:
        return f"array({comma_separated(f"'{value}'" for value in values)})"

    template_structs = [
        f"struct('{kind}' AS kind, '{template}' AS shape, {templates_by_kind is _UNAMBIGUOUS_TEMPLATES} AS telling, "
        f"{to_sql_array(CUES.get(kind, _NEUTRAL_WORDS))} AS cues)"
        for templates_by_kind in (
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {"decoy": _NEGATIVE_TEMPLATES},
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    alphabets = {
        "#": "0123456789",
        "~": "abcdefghijklmnopqrstuvwxyz",
        "^": "0123456789abcdef",
    }
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN {random_choice('fill', to_sql_array(alphabet), char_rng)}"
        for placeholder, alphabet in alphabets.items()
    )
    luhn_candidates = "transform(sequence(0, 9), d -> replace(draft, '?', string(d)))"
    is_valid = passes_luhn("regexp_replace(v, '[^0-9]', '')")
    return (
        spark.range(count, numPartitions=4)
        .selectExpr(
            "id",
            f"inline(array({random_choice('form', f'array({comma_separated(template_structs)})')}))",
        )
        .selectExpr(
            "*",
            f"{random_choice('setting', to_sql_array(_CONTEXT_TYPES))} AS setting",
            f"array_join(transform(split(shape, ''), (m, i) -> CASE m {placeholder_cases} ELSE m END), '') "
            "AS draft",
        )
        .selectExpr(
            "kind",
            "kind <> 'decoy' AND (setting = 'cued' OR telling AND setting = 'neutral') AS personal",
            f"{random_choice('opening', to_sql_array(_PREFIXES))} || CASE setting "
            f"WHEN 'cued' THEN {random_choice('word', 'cues')} "
            f"WHEN 'neutral' THEN {random_choice('word', to_sql_array(_NEUTRAL_WORDS))} "
            f"ELSE {random_choice('word', to_sql_array(NEGATIVE_CUES))} END || {random_choice('joint', to_sql_array(_SEPARATORS))} "
            "AS lead_in",
            f"IF(contains(draft, '?'), filter({luhn_candidates}, v -> {is_valid})[0], draft) AS filled",
            f"{random_choice('ending', to_sql_array(_SUFFIXES))} AS ending",
        )
        .selectExpr(
            "lead_in || filled || ending AS text",
            "IF(personal, array(named_struct('start', length(lead_in), "
            "'end', length(lead_in || filled), 'kind', kind)), array()) AS spans",
        )
    )
