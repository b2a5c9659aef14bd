"""Reports on bridge volume and USD valuation quality."""
