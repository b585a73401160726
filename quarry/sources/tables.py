"""Declared schemas of the stored tables and the loader that reads them.

Each table is read with its declared schema rather than an inferred one, so a file whose
column types drift fails at the scan instead of producing wrong sums later. Declared keys,
references and column rules live here too: Parquet has no constraints, so the quality jobs
in ``quarry.operators.quality`` enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column types of the stored tables. Money is decimal(19,4), timestamps carry no zone,
# surrogate keys are bigint and unsigned tiny integers are stored as smallint.
SCHEMAS: dict[str, str] = {
    "internet_sales": (
        "product_key bigint, order_date_key int, due_date_key int, ship_date_key int, "
        "customer_key bigint, promotion_key bigint, currency_key bigint, sales_territory_key bigint, "
        "sales_order_number string, sales_order_line_number smallint, revision_number smallint, "
        "order_quantity smallint, unit_price decimal(19,4), extended_amount decimal(19,4), "
        "unit_price_discount_pct double, discount_amount double, product_standard_cost decimal(19,4), "
        "total_product_cost decimal(19,4), sales_amount decimal(19,4), tax_amt decimal(19,4), "
        "freight decimal(19,4), carrier_tracking_number string, customer_po_number string, "
        "order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz"
    ),
    "dim_customer": (
        "customer_key bigint, geography_key bigint, customer_alternate_key string, title string, "
        "first_name string, middle_name string, last_name string, name_style boolean, birth_date date, "
        "marital_status string, suffix string, gender string, email_address string, "
        "yearly_income decimal(19,4), total_children smallint, number_children_at_home smallint, "
        "english_education string, english_occupation string, house_owner_flag string, "
        "number_cars_owned smallint, address_line1 string, address_line2 string, phone string, "
        "date_first_purchase date, commute_distance string, city string, state_province_code string, "
        "state_province_name string, country_region_code string, country_region_name string, "
        "postal_code string, sales_territory_key bigint, sales_territory_region string, "
        "sales_territory_country string, sales_territory_group string"
    ),
    "dim_product": (
        "product_key bigint, product_alternate_key string, product_subcategory_key bigint, "
        "product_subcategory_name string, product_category_key bigint, product_category_name string, "
        "weight_unit_measure_code string, size_unit_measure_code string, english_product_name string, "
        "french_product_name string, standard_cost decimal(19,4), finished_goods_flag boolean, "
        "color string, safety_stock_level smallint, reorder_point smallint, list_price decimal(19,4), "
        "size string, size_range string, weight double, days_to_manufacture int, product_line string, "
        "dealer_price decimal(19,4), product_class string, style string, model_name string, "
        "english_description string, start_date timestamp_ntz, end_date timestamp_ntz, status string"
    ),
    "policy_version": (
        "cert_nbr string, seq_nbr int, prod_cd string, app_type string, curr_cd string, grp_id bigint, "
        "grp_name string, agent_id bigint, effect_dt timestamp_ntz, expire_dt timestamp_ntz, "
        "sold_dt timestamp_ntz, create_dt timestamp_ntz, mst_cert_nbr string, orig_dt timestamp_ntz, "
        "network_effect_dt timestamp_ntz, deduct decimal(19,4), pay_freq_cd string, "
        "urx_group_id string, prod_type string, product_family_code string, customer_number string"
    ),
    "policy_insured_detail": (
        "party_id bigint, cert_nbr string, seq_nbr int, ext_id string, insrd_id bigint, "
        "computed_effect_dt timestamp_ntz, computed_expire_dt timestamp_ntz, id_card_ind smallint"
    ),
    "policy_dependant_detail": (
        "party_id bigint, cert_nbr string, seq_nbr int, ext_id string, dpd_insrd_id bigint, "
        "mst_insrd_id bigint, computed_effect_dt timestamp_ntz, computed_expire_dt timestamp_ntz, "
        "id_card_ind smallint"
    ),
    "insured_master": (
        "insrd_id bigint, name string, dob timestamp_ntz, gender string, ssn_passport string"
    ),
    "id_card_request": (
        "request_id bigint, cert_nbr string, party_list string, requested_at timestamp_ntz"
    ),
    "agent": (
        "agent_id bigint, party_id bigint, agent_name string, contact_name string, "
        "addresses array<struct<usage_code:string,line1:string,line2:string,city:string,state_code:string,"
        "state_desc:string,country_id:bigint,country_desc:string,postal_code:string>>, "
        "phones array<struct<type_code:string,usage_code:string,phone_number:string,extension:string,"
        "active_ind:smallint,primary_ind:smallint>>, "
        "econtacts array<struct<type_code:string,usage_code:string,econtact:string,active_ind:smallint,"
        "primary_ind:smallint>>"
    ),
    "property_product_value": (
        "prop_val_id bigint, prop_id bigint, prod_cd string, app_type string, value string, "
        "description string, effect_dt timestamp_ntz, expire_dt timestamp_ntz"
    ),
    "certificate_document": (
        "doc_ver_id bigint, cert_nbr string, seq_nbr int, type_cd_id bigint, doc_filename string"
    ),
    "claim_authorization": (
        "claim_authorization_id bigint, form_id string, claim_source_id int, y_reg_num string, "
        "created_at timestamp_ntz"
    ),
    "eav_case": "ct_id string, ctype_id string, case_tag string",
    "eav_relation": "source_id string, rtype_id string, entity_id string",
    "eav_property": "source_id string, ptype_id string, pak_value string",
    "change_event": "event_id bigint, posted_at timestamp_ntz, database_user string, xml_event string",
}


@dataclass(frozen=True)
class ColumnRules:
    """Declared column rules of one table: required columns, text lengths, unsigned tiny ints."""

    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    tiny_unsigned: tuple[str, ...] = ()


# Declared rules of the warehouse tables, as the warehouse DDL states them.
COLUMN_RULES: dict[str, ColumnRules] = {
    "internet_sales": ColumnRules(
        not_null=("product_key", "customer_key", "sales_order_number", "sales_amount"),
        max_length={
            "sales_order_number": 20,
            "carrier_tracking_number": 25,
            "customer_po_number": 25,
        },
        tiny_unsigned=("sales_order_line_number", "revision_number"),
    ),
    "dim_customer": ColumnRules(
        not_null=("customer_alternate_key",),
        max_length={
            "customer_alternate_key": 15,
            "first_name": 50,
            "last_name": 50,
            "email_address": 50,
            "phone": 20,
            "address_line1": 120,
        },
        tiny_unsigned=("total_children", "number_children_at_home", "number_cars_owned"),
    ),
    "dim_product": ColumnRules(
        not_null=("english_product_name", "color"),
        max_length={
            "english_product_name": 50,
            "model_name": 50,
            "english_description": 400,
            "product_alternate_key": 25,
        },
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a stored table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy access to the stored tables of one data folder: ``Tables(spark, root).internet_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
