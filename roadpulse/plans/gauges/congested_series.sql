SELECT exporter, road_id, zone_name, road_type, sample_ts, speed FROM {{instants}} WHERE congested
