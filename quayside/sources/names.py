"""Lookup tables for chapter and province labels, with built-in defaults."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.tables import read_table

# Short labels for the Harmonized System chapters, as shown in published reports. Chapter 77 is unused.
CHAPTER_LABELS = {
    "01": "Live animals",
    "02": "Meat & offal",
    "03": "Fish & seafood",
    "04": "Dairy products",
    "05": "Other animal products",
    "06": "Live trees & plants",
    "07": "Vegetables",
    "08": "Fruit & nuts",
    "09": "Coffee, tea & spices",
    "10": "Cereals",
    "11": "Milling products",
    "12": "Oil seeds",
    "13": "Resins & gums",
    "14": "Vegetable materials",
    "15": "Animal/veg fats & oils",
    "16": "Prepared meat & fish",
    "17": "Sugars",
    "18": "Cocoa & cocoa products",
    "19": "Prepared cereals",
    "20": "Prepared vegetables",
    "21": "Misc food preparations",
    "22": "Beverages & spirits",
    "23": "Food industry residues",
    "24": "Tobacco",
    "25": "Salt, sulphur, stone, cement",
    "26": "Ores, slag & ash",
    "27": "Mineral fuels & oils",
    "28": "Inorganic chemicals",
    "29": "Organic chemicals",
    "30": "Pharmaceuticals",
    "31": "Fertilizers",
    "32": "Tanning & dye extracts",
    "33": "Cosmetics & perfumes",
    "34": "Soap & cleaning products",
    "35": "Protein substances",
    "36": "Explosives",
    "37": "Photographic goods",
    "38": "Misc chemical products",
    "39": "Plastics",
    "40": "Rubber",
    "41": "Raw hides & skins",
    "42": "Leather goods",
    "43": "Furskins",
    "44": "Wood & wood articles",
    "45": "Cork",
    "46": "Basketware",
    "47": "Wood pulp",
    "48": "Paper & paperboard",
    "49": "Printed books & media",
    "50": "Silk",
    "51": "Wool",
    "52": "Cotton",
    "53": "Vegetable textile fibres",
    "54": "Man-made filaments",
    "55": "Man-made staple fibres",
    "56": "Wadding & felt",
    "57": "Carpets",
    "58": "Special woven fabrics",
    "59": "Coated textiles",
    "60": "Knitted fabrics",
    "61": "Knitted apparel",
    "62": "Woven apparel",
    "63": "Other made-up textiles",
    "64": "Footwear",
    "65": "Headgear",
    "66": "Umbrellas",
    "67": "Feathers & artificial flowers",
    "68": "Stone & cement articles",
    "69": "Ceramic products",
    "70": "Glass",
    "71": "Precious metals & stones",
    "72": "Iron & steel",
    "73": "Articles of iron & steel",
    "74": "Copper",
    "75": "Nickel",
    "76": "Aluminium",
    "78": "Lead",
    "79": "Zinc",
    "80": "Tin",
    "81": "Other base metals",
    "82": "Tools & cutlery",
    "83": "Miscellaneous metal articles",
    "84": "Machinery & mechanical appliances",
    "85": "Electrical equipment",
    "86": "Railway equipment",
    "87": "Vehicles",
    "88": "Aircraft & spacecraft",
    "89": "Ships & boats",
    "90": "Optical & medical instruments",
    "91": "Clocks & watches",
    "92": "Musical instruments",
    "93": "Arms & ammunition",
    "94": "Furniture",
    "95": "Toys & sports equipment",
    "96": "Miscellaneous manufactures",
    "97": "Works of art",
    "98": "Special transactions (CA)",
    "99": "Confidential / low-value (CA)",
}

# Province and territory names, plus a placeholder for trade with no province.
PROVINCE_LABELS = {
    "AB": "Alberta",
    "BC": "British Columbia",
    "MB": "Manitoba",
    "NB": "New Brunswick",
    "NL": "Newfoundland & Labrador",
    "NT": "Northwest Territories",
    "NS": "Nova Scotia",
    "NU": "Nunavut",
    "ON": "Ontario",
    "PE": "Prince Edward Island",
    "QC": "Quebec",
    "SK": "Saskatchewan",
    "YT": "Yukon",
    "ZZ": "Unspecified (re-exports)",
}


@dataclass(frozen=True)
class LabelLookups:
    """The chapter and province (code, name) lookup tables used to label reports."""

    hs: DataFrame
    provinces: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LabelLookups:
        return cls(
            read_table(spark, data_dir, "hs_names"),
            read_table(spark, data_dir, "province_names"),
        )

    @classmethod
    def default(cls, spark: SparkSession) -> LabelLookups:
        def build_lookup(labels: dict[str, str]) -> DataFrame:
            return spark.createDataFrame(
                pa.table({"code": list(labels), "name": list(labels.values())})
            )

        return cls(build_lookup(CHAPTER_LABELS), build_lookup(PROVINCE_LABELS))
