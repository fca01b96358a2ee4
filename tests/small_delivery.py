"""Synthetic source CSV files, small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

FILES = {
    "source_crm/cust_info.csv": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,K1,Adda,Moss,S,F,2023-01-01",
        "1,K1, Ada,Moss,M,F,2024-01-01",
        "2,K2,Bo,Reed,S,,2024-01-01",
    ],
    "source_crm/prd_info.csv": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "1,CA-TE-TENT-1,Tent,10,M ,2022-01-01,2001-01-01",
        "2,CA-TE-TENT-1,Tent,12,M ,2023-01-01,",
        "3,CA-TE-PEG-1,Peg,,S ,2023-06-01,",
    ],
    "source_crm/sales_details.csv": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
        "sls_sales,sls_quantity,sls_price",
        "O1,TENT-1,1,20240301,20240303,20240310,,2,30",
        "O2,PEG-1,2,0,20240303,20240310,45,9,-5",
        "O3,cut off",
    ],
    "source_erp/CUST_AZ12.csv": [
        "CID,BDATE,GEN",
        "NASK1,1980-05-05,Male",
        "K2,2999-01-01,M",
    ],
    "source_erp/LOC_A101.csv": ["CID,CNTRY", "K-1,Germany", "K-2,US"],
    "source_erp/PX_CAT_G1V2.csv": [
        "ID,CAT,SUBCAT,MAINTENANCE",
        "CA_TE,Camping,Tents,Yes",
        "WI_SK,Winter,Skis,Yes",
    ],
}


def write(output_dir: Path, excluded_file: str | None = None) -> str:
    """Write the CSV files with CRLF line endings and return the output directory path."""
    for name, lines in FILES.items():
        if name != excluded_file:
            (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / name).write_bytes("\r\n".join(lines).encode())
    return str(output_dir)
