"""Decoding of the official state and region codes.

The maps are small fixed literals, so decoding is a ``CASE``-free map lookup
inside the generated code; no join is needed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Official two-digit state codes and state names, in code order.
STATE_NAMES = {
    11: "Rondônia", 12: "Acre", 13: "Amazonas", 14: "Roraima", 15: "Pará",
    16: "Amapá", 17: "Tocantins", 21: "Maranhão", 22: "Piauí", 23: "Ceará",
    24: "Rio Grande do Norte", 25: "Paraíba", 26: "Pernambuco", 27: "Alagoas",
    28: "Sergipe", 29: "Bahia", 31: "Minas Gerais", 32: "Espírito Santo",
    33: "Rio de Janeiro", 35: "São Paulo", 41: "Paraná", 42: "Santa Catarina",
    43: "Rio Grande do Sul", 50: "Mato Grosso do Sul", 51: "Mato Grosso",
    52: "Goiás", 53: "Distrito Federal",
}

# Region codes of the course extract and their names.
REGION_NAMES = {1: "Norte", 2: "Nordeste", 3: "Sudeste", 4: "Sul", 5: "Centro-Oeste"}

# Region given to a state whose region code is missing or unknown.
FALLBACK_REGION = "Centro-Oeste"

# Name given to a municipality the name sheet does not list.
UNKNOWN_MUNICIPALITY = "N/D"


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def state_name(code: Column) -> Column:
    """Official name of a state code; any other code ``c`` gives ``UF c``."""
    return F.coalesce(F.try_element_at(_literal_map(STATE_NAMES), code),
                      F.concat(F.lit("UF "), code.cast("string")))


def region_name(code: Column) -> Column:
    """Name of a region code; NULL or unknown codes give the fallback region."""
    return F.coalesce(F.try_element_at(_literal_map(REGION_NAMES), code), F.lit(FALLBACK_REGION))


def is_official_state(code: Column) -> Column:
    return code.isin(list(STATE_NAMES))


def is_known_region(code: Column) -> Column:
    return code.isin(list(REGION_NAMES))
