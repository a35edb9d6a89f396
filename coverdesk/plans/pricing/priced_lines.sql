-- Every line with the prices that follow from each of its product's price list rows.
SELECT line.*, snt,
       CASE service_level WHEN '24x7x2' THEN sss2p WHEN '24x7x2OS' THEN ssc2p
            WHEN '24x7x4' THEN sssnp WHEN '24x7x4OS' THEN ssc4p WHEN '8x5x4' THEN sssne
            WHEN '8x5x4OS' THEN ssc4s WHEN 'NBD' THEN sssnt WHEN '8x5xNDBOS' THEN sscs
            WHEN 'DR 24x7x4OS' THEN ssdr7 WHEN 'DR 8x5xNDBOS' THEN ssdr5
            WHEN 'SNTC NO RMA' THEN sssw ELSE 0 END AS base_price,
       if(uplift IS NULL, 0, coalesce(base_price::DECIMAL(20, 2) * multiplier, 0)) AS level_price,
       sntc_sspt_offer_flag AS offer,
       coalesce(CASE
           WHEN contract_type = 'SNC' THEN sssnc
           WHEN contract_type = 'SNCO' THEN coalesce(ssnco, sssnt)
           WHEN contract_type = 'PSUP' THEN coalesce(sssnp, sssnt)
           WHEN contract_type IN ('PSRT', 'PSUT', 'LSNT') THEN sssnt
           WHEN offer = 'SP Base' AND contract_type IN ('SPAR1', 'SBAR1') THEN sssnt
           WHEN offer = 'SP Base' AND contract_type = 'SPAR2' THEN coalesce(sssne, sssnt)
           WHEN offer = 'SP Base' AND contract_type = 'SPAR3' THEN coalesce(sssnp, sssnt)
           WHEN offer = 'SP Base' AND contract_type = 'SPAR4' THEN coalesce(sss2p, sssnt)
           WHEN offer = 'SP Base' AND contract_type = 'SPC2P' THEN coalesce(ssc2p, sssnt)
           WHEN offer = 'SP Base' AND contract_type = 'SPCS' THEN coalesce(sscs, sssnt)
           WHEN offer = 'SP Base' AND contract_type = 'SPC4P' THEN ssc4p
           WHEN offer = 'TELEPRESENCE CUSTOMERS' AND contract_type = 'ECDN' THEN sssnt
           WHEN offer = 'TELEPRESENCE CUSTOMERS' AND contract_type = 'ECDO' THEN sscs
           WHEN offer = 'Combined Services' THEN level_price
           WHEN contract_type = 'C2P' THEN coalesce(ssc2p, sssnt)
           WHEN contract_type = 'CS' THEN coalesce(sscs, sssnt)
           WHEN contract_type = 'UCSD5' THEN coalesce(ssdr5, sssnt)
           WHEN contract_type = 'UCSD7' THEN coalesce(ssdr7, sssnt)
           WHEN contract_type IN ('3C4P', 'C4P', 'C4S') THEN coalesce(ssc4p, sssnt)
           WHEN contract_type = 'S2P' THEN coalesce(sss2p, sssnt)
           WHEN contract_type = 'SNTE' THEN coalesce(sssne, sssnt)
           WHEN contract_type = 'SNTP' THEN coalesce(sssnp, sssnt)
           WHEN contract_type IN ('3SNTP', '5SNTP') THEN sssnp
           WHEN contract_type IN ('3SNT', '5SNT', 'SNT') THEN sssnt
           WHEN contract_type = 'SW' THEN coalesce(sssnt, sssw)
           WHEN contract_type = 'ECMU' THEN ecmus
       END, 0) AS uplift_price,
       l2nbd::DECIMAL(20, 2) + l2swt AS track_price,
       coalesce(annualized_extended_contract_line_list_usd_amount, 0) AS current_price
FROM installed_base line LEFT JOIN price_list ON product_sku = product_id
