"""DataFrame -> DataFrame operators: cleansing, registry join, reports, audits."""
