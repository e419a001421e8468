-- header_conform_audit: DuckDB statement of the query's result over the stored tables.
SELECT file_id, list_filter(['Agency', 'Advertiser', 'Product', 'Estimate', 'MarketCode', 'MktRank', 'Market', 'Network', 'Station', 'Medium', 'WeekOf', 'DemoOrder', 'demo', 'BuyRotation', 'BuyFm_To', 'BuyPgmName', 'LengthOfSpot', 'BuyCommercial', 'BuyDayPart', 'AirDate', 'AirDay', 'AirTime', 'DurationCml', 'AirISCI', 'ISCI_ADID_Title', 'AirProgram', 'EstRatings', 'ActRatings', 'ActImpression', 'RtgSource', 'BuyCount', 'AirCount', 'AirDetectedEvent', 'ActRatingDisply', 'NationalMktCount', 'NationalMktMin', 'ActImpressionDisplay', 'ReportFlag'], lambda c: NOT list_contains(conf, c)) AS missing,
       list_filter(names, lambda x: NOT list_contains(['Agency', 'Advertiser', 'Product', 'Estimate', 'Market Code', 'Market Rank', 'Market', 'Network', 'Station', 'Media Type', 'Week Of', 'Type of Demographic', 'Demographic', 'Buy Rotation', 'Buy Time Period', 'Buy Prg Name', 'Spot Length', 'ISCI in Buy', 'Buy Dayprt', 'Air Date', 'Air Day', 'Air Time', 'ISCI Length', 'Air ISCI', 'Cmml Title', 'Aired Prg Name', 'Est Ratings', 'Act Ratings', 'Act Impression', 'Rtg Source', 'Buy Count', 'Air Count', 'Air Detected Event', 'ActRatingDisply', 'NationalMktCount', 'NationalMktMin', 'ActImpressionDisplay', 'ReportFlag', 'MarketCode', 'MktRank', 'Medium', 'WeekOf', 'DemoOrder', 'demo', 'BuyRotation', 'BuyFm_To', 'BuyPgmName', 'LengthOfSpot', 'BuyCommercial', 'BuyDayPart', 'AirDate', 'AirDay', 'AirTime', 'DurationCml', 'AirISCI', 'ISCI_ADID_Title', 'AirProgram', 'EstRatings', 'ActRatings', 'ActImpression', 'RtgSource', 'BuyCount', 'AirCount', 'AirDetectedEvent', 'BuyFm-To', 'ISCI/ADID Title'], x)) AS extra, collision
FROM prof WHERE header_line IS NOT NULL
