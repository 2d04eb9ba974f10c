"""Simple views over the register, used as sources for searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim

from emberbook.plans.register import DEFAULT_TENANT, Register


def sites_of(register: Register, tenant_id: int) -> DataFrame:
    """Return a tenant's sites as stored, left-joined to the post town lookup on postcode."""
    towns = register.lookup("POST", "listed_postcode", "post_town")
    return (
        register.table("site")
        .where(col("tenant_id") == tenant_id)
        .join(towns, rtrim("postcode") == col("listed_postcode"), "left")
        .select("site_id", "site_name", "site_ref", "postcode", "post_town")
    )


def persons_of(register: Register, tenant_id: int) -> DataFrame:
    """Return a tenant's contacts with role and company. ``role_id`` is null for unmatched roles."""
    roles = register.lookup("ROLE", "listed_role", "role_text")
    companies = register.lookup("FIRM", "listed_company", "company_name")
    return (
        register.table("person")
        .where(col("tenant_id") == tenant_id)
        .join(roles, col("role_id").cast("string") == col("listed_role"), "left")
        .join(
            companies, col("company_id").cast("string") == col("listed_company"), "left"
        )
        .select(
            "person_id",
            *(rtrim(name).alias(name) for name in ("first_name", "last_name", "title")),
            col("listed_role").alias("role_id"),
            *(rtrim(name).alias(name) for name in ("role_text", "company_name")),
        )
    )


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def tenant_site_view(
    spark: SparkSession,
    data_dir: str,
    tenant_id: int = DEFAULT_TENANT,
    view_name: str = "tenant_sites",
) -> DataFrame:
    """Register a tenant's sites and their post towns as a temporary view."""
    return _register_view(
        sites_of(Register.in_folder(spark, data_dir), tenant_id), view_name
    )


def tenant_person_view(
    spark: SparkSession,
    data_dir: str,
    tenant_id: int = DEFAULT_TENANT,
    view_name: str = "tenant_persons",
) -> DataFrame:
    """Register a tenant's contacts and their roles and companies as a temporary view."""
    return _register_view(
        persons_of(Register.in_folder(spark, data_dir), tenant_id), view_name
    )
