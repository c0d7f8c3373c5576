"""Analytics on crawl data and cleaned jobs. Every function takes and returns DataFrames."""
