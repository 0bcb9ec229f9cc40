"""Fixed label sets and field lists of the insight schema."""

from __future__ import annotations

# The 30 insight fields the extraction prompt asks for, in the prompt's order
# (the business key is written "Business" there).
INSIGHT_FIELDS = (
    "article_id", "title", "link", "author", "publication_date", "source", "summary",
    "keywords", "sentiment_score", "sentiment_percentage", "sentiment_analysis", "topics",
    "people", "organizations", "locations", "products", "events", "business",
    "funding_rounds", "investors", "financial_metrics", "sectors", "sub_sectors",
    "innovations", "trends", "market_gaps", "competitor_analysis", "customer_insights",
    "relevance_score", "severity_score",
)

# The 30 sector labels an answer may use, in the prompt's order.
SECTOR_LABELS = (
    "Healthcare AI", "Fintech AI", "Agritech", "Edtech", "Retail Tech", "Cybersecurity",
    "Generative AI", "Robotics & Automation", "AI Governance", "Digital Health", "Legal Tech",
    "AI in Marketing", "Smart Mobility", "AI in Real Estate", "AI in Manufacturing",
    "Climate Tech", "Energy Tech", "Space Tech", "Construction Tech",
    "Supply Chain & Logistics", "Transportation Tech", "Urban Tech", "Cleantech", "Food Tech",
    "BioTech", "Quantum Computing", "Neuroscience Tech", "Materials Science",
    "Precision Medicine", "Longevity Tech",
)

SENTIMENT_LABELS = ("Positive", "Neutral", "Negative")
BUSINESS_LABELS = ("B2B", "B2C")

# Multi-valued fields of the typed main table.
LIST_FIELDS = (
    "keywords", "topics", "people", "organizations", "locations", "products", "events",
    "funding_rounds", "investors", "sub_sectors", "innovations", "trends", "market_gaps",
)

# Score fields with their accepted closed ranges.
SCORE_RANGES = {
    "sentiment_score": (-1.0, 1.0),
    "sentiment_percentage": (0.0, 100.0),
    "relevance_score": (1.0, 10.0),
    "severity_score": (1.0, 10.0),
}

# Fields split into bridge tables by the flat-export splitter, in its order.
SPLIT_FIELDS = (
    "keywords", "sub_sectors", "products", "events", "trends", "organizations", "people",
    "investors", "funding_rounds",
)

# Bridges made from the typed main table: the split fields plus the three the dashboard
# expects but the splitter never made.
TYPED_BRIDGE_FIELDS = SPLIT_FIELDS + ("locations", "innovations", "market_gaps")

# Display names of the published tables, in publishing order.
PUBLISHED_NAMES = (
    "Main", "Sub Sectors", "Trends", "Market Gaps", "Innovations", "Keywords", "Locations",
    "Products", "People", "Organizations", "Events", "Funding Rounds", "Investors",
)

# Cell texts that the CSV reader treats as missing (whole cell, case-sensitive).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
