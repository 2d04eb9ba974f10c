"""Tests for standardising free-text locations. The mojibake examples are synthetic."""

from statistics import fmean

CASES = {
    "1F stairwell by door     ": (1, "stairwell", "by door", None),
    " b1 ARCHIVE, rekke WING\t": (-1, "archive", None, "Rekke"),
    "GF lift lobby north wall, Øst wing\xa0": (0, "lift lobby", "north wall", "Øst"),
    "Ground floor lift lobby north wall, Ã&#152;st wing": (
        0,
        "lift lobby",
        "north wall",
        "Øst",
    ),
    "12F café under stairs": (12, "café", "under stairs", None),
    "CafÃ©, 2nd floor": (2, "café", None, None),
    "basement staircase": (-1, "stairwell", None, None),
    "level 3 room 12 in cabinet": (3, "room 12", "in cabinet", None),
    "Room B12": (None, "room b12", None, None),
    "Room U2 3rd floor": (3, "room u2", None, None),
    "2F room B12": (2, "room b12", None, None),
    "room 12 floor 3": (3, "room 12", None, None),
    "Gang, 2. etg": (2, "gang", None, None),
    "1F store B2": (1, "store b2", None, None),
    "B2 wine cellar": (-2, "wine cellar", None, None),
    "somewhere": (None, "somewhere", None, None),
    " ": (None, None, None, None),
    None: (None, None, None, None),
}


def test_locations_are_parsed_into_components(build):
    data = build(
        field_def=[
            (1, 30, "EXT", "Place", "location "),
            (2, 30, "EXT", "Size", "size"),
        ],
        field_value=[(n, 1, 1, text) for n, text in enumerate(CASES)]
        + [(99, 1, 2, "6 kg")],
    )
    rows = sorted(data.run("standardise_locations").rows)
    components = {
        row.value_text: (row.floor_no, row.area, row.position, row.wing) for row in rows
    }
    assert components == CASES
    standardised = [row.standard_location for row in rows]
    assert standardised[2] == standardised[3] == "GF lift lobby north wall, Øst wing"
    assert standardised[-1] is None


def test_standardisation_extracts_floors_and_reduces_cardinality(large_data):
    rows = [
        row
        for row in large_data.result("standardise_locations").rows
        if row.standard_location
    ]
    assert fmean(row.floor_no is not None for row in rows) > 0.99
    assert (
        len({row.area for row in rows})
        < 25
        < len({row.value_text for row in rows}) / 100
    )
