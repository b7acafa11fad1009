"""DataFrame -> DataFrame operators of the enrichment, quality, report and word jobs."""
