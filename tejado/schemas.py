"""Column lists and types of the stored tables."""

from __future__ import annotations

# The 26 listing columns of the hand-off files, in stored order.
LISTING_FIELDS = [
    "listing_id", "source_name", "source_url", "title", "description", "price",
    "currency", "property_type", "bedrooms", "bathrooms", "parking_spaces",
    "square_meters", "lot_meters", "state", "municipality", "colonia",
    "address", "latitude", "longitude", "listing_status", "broker_name",
    "broker_phone", "created_at", "updated_at", "last_seen_at", "legal_status",
]

LISTING_TYPES = {
    "id": "bigint", "price": "decimal(18,2)", "bedrooms": "int", "bathrooms": "int",
    "parking_spaces": "int", "square_meters": "decimal(12,2)", "lot_meters": "decimal(12,2)",
    "latitude": "decimal(10,6)", "longitude": "decimal(10,6)", "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz", "last_seen_at": "timestamp_ntz",
}

LISTING_COLUMNS = ["id"] + LISTING_FIELDS

# The 33 post columns of the hand-off files, in stored order.
COMMUNITY_FIELDS = [
    "content_id", "source_key", "source_name", "source_type", "platform", "content_type",
    "title", "content", "author_display_name", "published_at", "source_url", "parent_url",
    "discussion_id", "comment_id", "engagement_metrics", "state", "municipality", "neighborhood",
    "property_type", "asking_price", "rent_price", "bedrooms", "bathrooms", "square_meters",
    "transaction_context", "housing_program_references", "financing_references", "relevant_entities",
    "extracted_keywords", "language", "sentiment", "crawl_timestamp", "legal_status",
]

COMMUNITY_TYPES = {
    "id": "bigint", "published_at": "timestamp_ntz", "asking_price": "decimal(18,2)",
    "rent_price": "decimal(18,2)", "bedrooms": "int", "bathrooms": "int",
    "square_meters": "decimal(12,2)", "housing_program_references": "array<string>",
    "financing_references": "array<string>", "relevant_entities": "array<string>",
    "extracted_keywords": "array<string>", "crawl_timestamp": "timestamp_ntz",
    "created_at": "timestamp_ntz",
}

COMMUNITY_COLUMNS = ["id"] + COMMUNITY_FIELDS + ["created_at"]

# The 27 columns of the source configuration file, in order.
REGISTRY_FIELDS = [
    "source_key", "source_name", "source_type", "platform", "country", "state", "municipality", "language", "url",
    "discovery_method", "access_method", "robots_policy", "crawl_policy", "crawl_frequency", "enabled",
    "content_types", "geographic_scope", "extraction_strategy", "parser_adapter", "deduplication_strategy",
    "last_crawled_at", "last_success_at", "last_error", "attribution_metadata", "legal_basis", "allowed_use", "status",
]

REGISTRY_TYPES = {"content_types": "array<string>", "geographic_scope": "array<string>",
                  "last_crawled_at": "timestamp_ntz", "last_success_at": "timestamp_ntz"}


def ddl(columns: list[str], types: dict[str, str]) -> str:
    """Spark DDL for ``columns``; a column not in ``types`` is a string."""
    return ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
