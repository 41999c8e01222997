"""Queue message jobs: data quality audits and sentiment analysis of posts."""
