-- One typed row per order header.
SELECT
    Auftragsnummer AS order_id,
    Auftragsstatus AS status,
    CAST(Anzahl_Pakete AS INTEGER) AS number_of_packages,
    Gutschein AS voucher_code,
    Email AS email
FROM order_overview
