"""Synthetic rows and response bodies, small enough to verify by hand."""

import json

from cropmart.domain import MAIZE, RICE, SOY, WHEAT

CROP_NAMES = {
    SOY: "Soja (em grão)",
    MAIZE: "Milho (em grão)",
    WHEAT: "Trigo (em grão)",
    RICE: "Arroz (em casca)",
}


def harvest(
    municipality_id, name, year, crop_code, area=None, quantity=None, yield_kg_ha=None
):
    """Build the three raw production rows (area, quantity and yield) for one harvest."""
    return [
        (
            municipality_id,
            name,
            year,
            crop_code,
            CROP_NAMES.get(crop_code),
            measure,
            None,
            None,
            value,
        )
        for measure, value in ((216, area), (214, quantity), (112, yield_kg_ha))
    ]


def production_record(
    municipality_id=1, name="Vila Alta - RS", year=2022, value="1000", **fields
):
    """Build one record of a production response body, a soy yield by default."""
    codes = {
        "D1C": str(municipality_id),
        "D2C": "112",
        "D3C": str(year),
        "D4C": str(SOY),
    }
    return {**codes, "D1N": name, "D4N": CROP_NAMES[SOY], "V": value, **fields}


def production_body(*records):
    return json.dumps([{"D1C": "header"}, *records])


def weather_body(dates, rain, et0):
    return json.dumps(
        {
            "daily": {
                "time": dates,
                "precipitation_sum": rain,
                "et0_fao_evapotranspiration": et0,
            }
        }
    )


def price_body(*points):
    return json.dumps(
        {"value": [{"VALDATA": date, "VALVALOR": price} for date, price in points]}
    )


class BatchSizeEncoder:
    """Stub encoder that fills every embedding with the size of its input batch."""

    identity = "batch size"

    def load(self):
        return lambda texts: [[len(texts)] * 384] * len(texts)
