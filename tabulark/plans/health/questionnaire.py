"""Schema, category encodings and form validation rules for the sixteen answers of the habits and body weight study."""

from tabulark.learning.preparation import FeatureSpec
from tabulark.operators.cleaning import AllowedValuesRule, RangeRule

ANSWER_TYPES = {
    "gender": "STRING",
    "age": "DOUBLE",
    "height": "DOUBLE",
    "weight": "DOUBLE",
    "family_history": "STRING",
    "favc": "STRING",
    "fcvc": "DOUBLE",
    "ncp": "DOUBLE",
    "caec": "STRING",
    "smoke": "STRING",
    "ch2o": "DOUBLE",
    "scc": "STRING",
    "faf": "DOUBLE",
    "tue": "DOUBLE",
    "calc": "STRING",
    "mtrans": "STRING",
}
ANSWER_COLUMNS = list(ANSWER_TYPES)
NUMERIC_COLUMNS = [name for name, dtype in ANSWER_TYPES.items() if dtype == "DOUBLE"]
CATEGORICAL_COLUMNS = [
    name for name, dtype in ANSWER_TYPES.items() if dtype == "STRING"
]
ANSWER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ANSWER_TYPES.items())

TARGET = "obesity"

# Weight goal for each obesity level, ordered from lowest level to highest.
GOAL_BY_LEVEL = {
    "Insufficient_Weight": "maintain",
    "Normal_Weight": "maintain",
    "Overweight_Level_I": "reduce",
    "Overweight_Level_II": "reduce",
    "Obesity_Type_I": "lose_steadily",
    "Obesity_Type_II": "lose_steadily",
    "Obesity_Type_III": "lose_steadily",
}
DEFAULT_GOAL = "lose"
LEVELS = list(GOAL_BY_LEVEL)

# Stored values of each categorical column. A value's list index is its ordinal code.
_NO_YES = ["no", "yes"]
_FREQUENCIES = ["no", "Sometimes", "Frequently", "Always"]
CODED_VALUES = {
    "gender": ["Male", "Female"],
    "family_history": _NO_YES,
    "favc": _NO_YES,
    "caec": _FREQUENCIES,
    "smoke": _NO_YES,
    "scc": _NO_YES,
    "calc": _FREQUENCIES,
    "mtrans": ["Walking", "Bike", "Public_Transportation", "Motorbike", "Automobile"],
    TARGET: LEVELS,
}

# Mappings from the form's display labels to stored values.
_YES_NO_CHOICES = {"Sim": "yes", "Não": "no"}
_FREQUENCY_CHOICES = {
    "Não": "no",
    "Às vezes": "Sometimes",
    "Frequentemente": "Frequently",
    "Sempre": "Always",
}
FORM_CHOICES = {
    "gender": {"Masculino": "Male", "Feminino": "Female"},
    "family_history": _YES_NO_CHOICES,
    "favc": _YES_NO_CHOICES,
    "caec": _FREQUENCY_CHOICES,
    "smoke": _YES_NO_CHOICES,
    "scc": _YES_NO_CHOICES,
    "calc": _FREQUENCY_CHOICES,
    "mtrans": {
        "Transporte Público": "Public_Transportation",
        "Andar": "Walking",
        "Automóvel": "Automobile",
        "Bicicleta": "Bike",
        "Outros": "Other",
    },
}
# Valid ranges for the form's numeric fields.
_FORM_LIMITS = {
    "age": RangeRule(14, 61, whole=True),
    "height": RangeRule(1, 2.5),
    "weight": RangeRule(30, 300),
    "fcvc": RangeRule(1, 3, whole=True),
    "ncp": RangeRule(1, 4, whole=True),
    "ch2o": RangeRule(1, 3, whole=True),
    "faf": RangeRule(0, 3, whole=True),
    "tue": RangeRule(0, 2, whole=True),
}
FORM_RULES = {
    name: (
        _FORM_LIMITS[name]
        if name in NUMERIC_COLUMNS
        else AllowedValuesRule(tuple(FORM_CHOICES[name]))
    )
    for name in ANSWER_COLUMNS
}

FEATURE_SPEC = FeatureSpec(
    numbers=NUMERIC_COLUMNS,
    categories=CATEGORICAL_COLUMNS,
    standardized=["age", "fcvc", "ncp", "ch2o", "faf", "tue", "bmi"],
    derived={"bmi": "try_divide(weight, height * height)"},
    zero_is_missing=["height"],
)
