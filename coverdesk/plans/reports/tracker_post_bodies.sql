-- uses: tracker_update
SELECT request_id, printf('{"opUrl":"%s","oaPackageType":"%s"}', oa_url, oa_package_type) AS body
FROM tracker_update
