"""Full and incremental loads of the star schema from staging, and post-load audits."""
